"""Demand and pay statistics by country. A posting's country is the client's country.

Country is free text with unbounded cardinality, so rankings use a distributed top-n and totals
come from aggregates. The unknown country is filtered out only after aggregation: filtering
postings that are cleaned on the fly would make Spark evaluate the country cleaning twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.functions import populations
from gigatlas.functions.numbers import (
    round_half_even,
    round_half_up,
    percent,
    percent_change,
)
from gigatlas.operators.categories import segment_shares
from gigatlas.operators.frames import (
    arg_max,
    arg_min,
    aggregate_to_rows,
    combine_single_rows,
    with_sql_columns,
)
from gigatlas.operators.inference import kruskal_wallis
from gigatlas.operators.ranks import (
    distribution,
    histogram,
    medians,
    quantile,
    weighted_mean,
    weighted_std,
)
from gigatlas.operators.volume import hourly_activity
from gigatlas.sources.scratch import materialise


def _rate_counts(postings: DataFrame) -> DataFrame:
    return histogram(
        postings.filter(populations.has_valid_hourly_rate()), ["country"], "hourly_mid"
    )


def _rate_stats_with_global_median(
    postings: DataFrame, min_rows: int, in_world: Column
) -> DataFrame:
    """Compute rate statistics for known countries with at least ``min_rows`` postings.

    The global median covers the countries that match the ``in_world`` predicate.
    """
    # Compute the global statistics as an extra group with a null country key.
    country_only = F.array("country")
    country_and_global = F.array("country", F.lit(None))
    counts_with_global = _rate_counts(postings).withColumn(
        "country",
        F.explode(F.when(in_world, country_and_global).otherwise(country_only)),
    )
    rates = (
        distribution(counts_with_global, ["country"], "hourly_mid", weight="n")
        .groupBy("country")
        .agg(
            F.sum("n").alias("n_postings"),
            quantile("hourly_mid", 0.5).alias("median_rate"),
            weighted_mean("hourly_mid").alias("mean_rate"),
            quantile("hourly_mid", 0.25).alias("p25"),
            quantile("hourly_mid", 0.75).alias("p75"),
            weighted_std("hourly_mid").alias("std"),
        )
    )
    eligible_rates = materialise(
        rates.filter(F.col("n_postings") >= min_rows), "country-rates"
    )
    global_median = (
        eligible_rates.filter("country IS NULL").select("median_rate").scalar()
    )
    return (
        eligible_rates.withColumn("global_median", global_median)
        .filter(populations.has_known_country())
        .withColumn("iqr", F.col("p75") - F.col("p25"))
        .withColumn("vs_global_pct", percent_change("median_rate", "global_median"))
    )


def country_rates(postings: DataFrame, min_rows: int) -> DataFrame:
    """Compare each country's hourly rates with the median of all postings with a known country."""
    rates = _rate_stats_with_global_median(
        postings, min_rows, in_world=populations.has_known_country()
    )
    return rates.drop("global_median").orderBy(F.desc("median_rate"), "country")


def global_median_rate(postings: DataFrame) -> DataFrame:
    """Return one row with the ``median`` used as the baseline in :func:`country_rates`."""
    valid_postings = postings.filter(
        populations.has_valid_hourly_rate() & populations.has_known_country()
    )
    return medians(valid_postings, [], "hourly_mid")


def top_countries(postings: DataFrame, min_rows: int) -> DataFrame:
    """Rank countries by median rate. Here the global median includes unknown countries."""
    rates = _rate_stats_with_global_median(postings, min_rows, in_world=F.lit(True))
    return (
        rates.join(distribution(rates, [], "median_rate"), "median_rate")
        .select(
            "country",
            F.col("n_postings").alias("postings"),
            round_half_up("median_rate", 2).alias("median_rate"),
            round_half_up("global_median", 2).alias("global_median"),
            round_half_up("vs_global_pct", 1).alias("vs_global_pct"),
            F.expr("int(n_total - n_below - n + 1) AS rate_rank"),
        )
        .orderBy("rate_rank", "country")
    )


def country_rate_codes(rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ISO alpha-3 codes to :func:`country_rates`, keeping unmatched countries."""
    return rates.join(codes, "country", "left").select(
        "country",
        "iso3",
        F.col("iso3").isNotNull().alias("mapped"),
        "n_postings",
        *(
            round_half_even(name, 2).alias(name)
            for name in ("median_rate", "p25", "p75")
        ),
    )


def country_kruskal(postings: DataFrame, min_rows: int) -> DataFrame:
    """Run a Kruskal-Wallis test on hourly rates across the countries in :func:`country_rates`."""
    counts = materialise(_rate_counts(postings), "rates").filter(
        populations.has_known_country()
    )
    eligible = histogram(counts, [], "country", weight="n").filter(
        F.col("n") >= min_rows
    )
    result = kruskal_wallis(
        counts.join(eligible, "country", "left_semi"), "country", "hourly_mid"
    )
    return result.withColumnsRenamed(
        {"n_groups": "n_countries", "n_values": "n_postings"}
    )


def rate_dispersion(postings: DataFrame, min_rows: int) -> DataFrame:
    """Return one row with the highest- and lowest-paying countries by median hourly rate.

    Uses reliable days only and includes the unknown country.
    """
    hourly = postings.filter(
        populations.is_reliable() & populations.has_valid_hourly_rate()
    )
    return (
        medians(hourly, ["country"], "hourly_mid")
        .filter(F.col("n") >= min_rows)
        .agg(
            F.count("*").alias("countries_compared"),
            arg_max("country", "median").alias("highest_country"),
            F.max("median").alias("highest_median"),
            arg_min("country", "median").alias("lowest_country"),
            F.min("median").alias("lowest_median"),
            (F.max("median") / F.min("median")).alias("rate_spread"),
        )
    )


def market_concentration(postings: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by reliable posting count. Ties share a running total."""
    volumes = (
        postings.filter(populations.is_reliable())
        .groupBy("country")
        .agg(F.count_if(populations.has_known_country()).alias("postings"))
        .filter("postings > 0")
    )
    country_counts = materialise(volumes, "volumes")
    sort_order = [F.desc("postings"), "country"]
    total = country_counts.agg(F.sum("postings")).scalar()
    top_n = country_counts.orderBy(*sort_order).limit(n)
    # The running total includes all tied countries, even those outside the top n.
    tie_counts = (
        country_counts.groupBy("postings").count().orderBy(F.desc("postings")).limit(n)
    )
    running_total = F.expr("sum(postings * count) OVER (ORDER BY postings DESC)")
    return (
        top_n.withColumn("rank", F.row_number().over(Window.orderBy(*sort_order)))
        .join(tie_counts.withColumn("running", running_total), "postings")
        .select(
            "rank",
            "country",
            "postings",
            round_half_up(percent("postings", total), 2).alias("pct_share"),
            round_half_up(percent("running", total), 2).alias("cumulative_pct"),
        )
        .orderBy("rank")
    )


def concentration_index(postings: DataFrame) -> DataFrame:
    """Compute top-country shares and the Herfindahl index for reliable and for hourly postings."""
    filters = {
        "reliable": populations.is_reliable(),
        "hourly": populations.has_valid_hourly_rate(),
    }
    has_country = populations.has_known_country()
    counts = (
        F.count_if(cond & has_country).alias(name) for name, cond in filters.items()
    )
    volumes = materialise(postings.groupBy("country").agg(*counts), "volumes")

    def build_metrics(name: str) -> dict[str, Column]:
        n, total = F.col(name), F.sum(name)
        top_five = volumes.orderBy(n.desc()).limit(5).agg(total).scalar()
        return {
            "postings": F.coalesce(total, F.lit(0)),
            "n_countries": F.count_if(n > 0),
            "top_country": F.when(total > 0, arg_max("country", name)),
            "top_one_pct": percent(F.max(n), total),
            "top_five_pct": percent(top_five, total),
            "hhi": F.try_divide(F.sum(n**2), total**2),
        }

    return aggregate_to_rows(
        volumes, "population", {name: build_metrics(name) for name in filters}
    )


def remote_landscape(
    postings: DataFrame, segments: DataFrame, min_rows: int
) -> DataFrame:
    """Summarise materialised postings in one row of demand metrics.

    Covers country concentration, peak and trough hours, rate dispersion and segment shares.
    """
    concentration = (
        concentration_index(postings)
        .filter("population = 'reliable'")
        .select("top_country", "top_one_pct", "top_five_pct", "hhi")
    )
    activity = hourly_activity(postings).selectExpr(
        "max(post_hour) FILTER (WHERE is_peak) AS peak_hour",
        "max(post_hour) FILTER (WHERE is_trough) AS trough_hour",
        "max(peak_trough_ratio) AS peak_trough_ratio",
    )
    segment_names = ("creative", "technical")
    shares = segment_shares(postings, segments).selectExpr(
        *(
            f"max(pct_share) FILTER (WHERE segment = '{name}') AS {name}_pct"
            for name in segment_names
        )
    )
    # An undefined segment's share defaults to 0, or to null if there are no postings.
    default_share = "if(peak_hour IS NULL, NULL, 0)"
    return with_sql_columns(
        combine_single_rows(
            concentration, activity, rate_dispersion(postings, min_rows), shares
        ),
        **{
            f"{name}_pct": f"coalesce({name}_pct, {default_share})"
            for name in segment_names
        },
    )
