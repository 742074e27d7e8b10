"""Pay statistics by pay type. Hourly rates and fixed-price budgets are never pooled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.functions import populations
from gigatlas.operators.ranks import histogram, medians
from gigatlas.sources.scratch import materialise


def analysable_pay() -> Column:
    """Return a ``pay`` column with the posting's hourly rate or budget, or null if invalid."""
    return F.when(populations.has_valid_pay(), F.col("pay_value")).alias("pay")


def mean_hourly_rate() -> Column:
    """Return an aggregate expression for the mean of valid hourly rates."""
    return F.avg(F.when(populations.has_valid_hourly_rate(), F.col("hourly_mid")))


def mean_budget() -> Column:
    """Return an aggregate expression for the mean of valid fixed-price budgets."""
    return F.avg(F.when(populations.has_valid_fixed_budget(), F.col("budget")))


def medians_by_pay_type(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``median_hourly`` and ``median_budget`` for each group.

    ``counts`` must hold the number of ``postings`` per ``is_hourly`` and ``pay``.
    """
    return (
        medians(counts, [*keys, "is_hourly"], "pay", weight="postings")
        .groupBy(*keys)
        .agg(
            F.expr("max(median) FILTER (WHERE is_hourly) AS median_hourly"),
            F.expr("max(median) FILTER (WHERE NOT is_hourly) AS median_budget"),
        )
    )


def pay_histogram(
    postings: DataFrame, bins: int = 50, hourly_cap: float = 150.0
) -> DataFrame:
    """Count capped hourly rates and log10 budgets in equal-width bins, including empty bins."""
    capped_rate = F.when(F.col("is_hourly"), F.least("pay_value", F.lit(hourly_cap)))
    scaled = postings.filter(populations.has_valid_pay()).withColumn(
        "x", capped_rate.otherwise(F.log10("pay_value"))
    )
    value_counts = materialise(histogram(scaled, ["pay_type"], "x"), "pay-values")

    margin = F.when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    bounds = value_counts.groupBy("pay_type").agg(
        (F.min("x") - margin).alias("low"), (F.max("x") + margin).alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    position = F.round(bins * (F.col("x") - low) / span, 9)
    bin_counts = (
        value_counts.join(F.broadcast(bounds), "pay_type")
        .groupBy(
            "pay_type", F.least(F.floor(position) + 1, F.lit(bins)).alias("bin_no")
        )
        .agg(F.sum("n").alias("postings"))
    )
    return (
        bounds.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts, ["pay_type", "bin_no"], "left")
        .select(
            "pay_type",
            "bin_no",
            (low + span * (F.col("bin_no") - 1) / bins).alias("bin_low"),
            (low + span * F.col("bin_no") / bins).alias("bin_high"),
            F.coalesce("postings", F.lit(0)).alias("postings"),
        )
    )
