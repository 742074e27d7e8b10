"""Category-level aggregations: posting volume, pay and classification confidence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.functions import populations
from gigatlas.functions.numbers import (
    round_half_even,
    round_half_up,
    percent,
    percent_where,
    sum_where,
)
from gigatlas.operators.frames import Levels, aggregate_levels, global_aggregate
from gigatlas.operators.pay import (
    analysable_pay,
    mean_budget,
    mean_hourly_rate,
    medians_by_pay_type,
)
from gigatlas.operators.ranks import medians
from gigatlas.settings import RULE_TIERS, UNMATCHED_TIER
from gigatlas.sources.scratch import materialise

TIER_LEVELS: Levels = {
    "total": (),
    "category": ("category",),
    "tier": ("category_tier",),
    "category_tier": ("category", "category_tier"),
}


def summarise_categories(postings: DataFrame) -> DataFrame:
    """Summarise volume, share, pay mix, mean rate and classification confidence by category."""
    return (
        postings.groupBy("category")
        .agg(
            F.count("*").alias("postings"),
            round_half_up(
                percent(F.count("*"), global_aggregate(F.sum(F.count("*")))), 2
            ).alias("pct_of_market"),
            round_half_up(
                percent_where(populations.is_confidently_classified()), 1
            ).alias("pct_high_confidence"),
            F.count_if("is_hourly").alias("hourly_jobs"),
            F.count_if(~F.col("is_hourly")).alias("fixed_jobs"),
            round_half_up(mean_hourly_rate(), 2).alias("avg_hourly_rate"),
            round_half_up(percent_where("pay_disclosed"), 1).alias("pct_pay_disclosed"),
        )
        .orderBy(F.desc("postings"), "category")
    )


def category_pay(postings: DataFrame) -> DataFrame:
    """Return each category's volume, share matched by specific rules and median pay by pay type."""
    counts = materialise(
        postings.groupBy(
            "category", "category_tier", "is_hourly", analysable_pay()
        ).agg(F.count("*").alias("postings")),
        "category-pay",
    )
    n_specific = sum_where(populations.is_confidently_classified(), "postings")
    volumes = counts.groupBy("category").agg(
        F.sum("postings").alias("postings"),
        round_half_even(percent(n_specific, F.sum("postings")), 1).alias(
            "pct_specific_tier"
        ),
    )
    return volumes.join(medians_by_pay_type(counts, ["category"]), "category", "left")


def best_paying_roles(postings: DataFrame, min_rows: int) -> DataFrame:
    """Rank categories with at least ``min_rows`` valid hourly postings by median hourly rate."""
    rank_window = Window.orderBy(F.desc("median_hourly_rate"), "category")
    return (
        medians(
            postings.filter(populations.has_valid_hourly_rate()),
            ["category"],
            "hourly_mid",
        )
        .filter(F.col("n") >= min_rows)
        .select(
            "category",
            F.col("n").alias("hourly_postings"),
            round_half_up("median", 2).alias("median_hourly_rate"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
    )


def _reliable_volumes(postings: DataFrame) -> DataFrame:
    reliable_postings = postings.filter(populations.is_reliable())
    return reliable_postings.groupBy("category").agg(F.count("*").alias("postings"))


def category_mix(postings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by volume, with their shares of all reliable postings."""
    return (
        _reliable_volumes(postings)
        .select(
            F.row_number()
            .over(Window.orderBy(F.desc("postings"), "category"))
            .alias("rank"),
            "category",
            "postings",
            percent("postings", global_aggregate(F.sum("postings"))).alias("pct_share"),
        )
        .filter(F.col("rank") <= n)
    )


def segment_shares(postings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the count and share of reliable postings per segment (a named set of categories)."""
    volumes = materialise(_reliable_volumes(postings), "category-volumes")
    return (
        segments.selectExpr(
            "segment", "explode_outer(array_distinct(categories)) AS category"
        )
        .join(volumes, "category", "left")
        .groupBy("segment")
        .agg(F.expr("coalesce(sum(postings), 0) AS postings"))
        .withColumn(
            "pct_share", percent("postings", volumes.agg(F.sum("postings")).scalar())
        )
    )


def pay_by_category_country(
    postings: DataFrame, countries: int = 6, min_rows: int = 50
) -> DataFrame:
    """Return volume and mean pay of reliable postings by category for the top countries.

    Countries are ranked by their total postings, including unreliable ones.
    """
    stats = postings.groupBy("category", "country", "ts_reliable").agg(
        F.count("*").alias("postings"),
        round_half_up(mean_hourly_rate(), 2).alias("avg_hourly"),
        round_half_up(mean_budget()).alias("avg_budget"),
    )
    known_country_stats = materialise(stats, "country-cells").filter(
        populations.has_known_country()
    )
    volumes = known_country_stats.groupBy("country").agg(
        F.sum("postings").alias("volume")
    )
    top_countries = volumes.orderBy(F.desc("volume"), "country").limit(countries)
    rank_window = Window.partitionBy("country").orderBy(F.desc("postings"))
    return (
        known_country_stats.filter(
            populations.is_reliable() & (F.col("postings") >= min_rows)
        )
        .join(F.broadcast(top_countries), "country", "left_semi")
        .select("category", "country", "postings", "avg_hourly", "avg_budget")
        .withColumn("rank_in_country", F.rank().over(rank_window))
        .orderBy("country", "rank_in_country", "category")
    )


def category_tier_crosstab(postings: DataFrame) -> DataFrame:
    """Count each category's postings by the rule tier that classified them."""
    return postings.groupBy("category").agg(
        *(
            F.count_if(F.col("category_tier") == tier).alias(f"n_{tier}")
            for tier in (*RULE_TIERS, UNMATCHED_TIER)
        ),
        round_half_even(
            percent_where(populations.is_confidently_classified()), 1
        ).alias("pct_specific"),
    )


def category_tier_rollup(postings: DataFrame) -> DataFrame:
    """Return posting counts and shares of the total: overall, by category, by tier and by both."""
    counts = postings.groupBy("category", "category_tier").count()
    rollup = aggregate_levels(
        counts, TIER_LEVELS, "group_level", [], F.sum("count").alias("postings")
    )
    return rollup.select(
        "group_level",
        "category",
        "category_tier",
        "postings",
        percent("postings", global_aggregate(F.max("postings"))).alias("pct_of_total"),
    )
