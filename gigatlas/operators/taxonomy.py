"""Title classification by ordered phrase rules, and metrics for evaluating the rules."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.functions.numbers import sum_where
from gigatlas.functions.phrases import all_matches, first_match
from gigatlas.operators.frames import aggregate_to_rows, with_sql_columns
from gigatlas.operators.lookups import (
    find_contained_phrases,
    collect_word_list,
    join_lookup,
    salted_join,
)
from gigatlas.operators.sampling import sample_per_group
from gigatlas.settings import OTHER_CATEGORY, RULE_TIERS, UNMATCHED_TIER
from gigatlas.sources.scratch import materialise

MAX_DISPLAY_TITLE_LENGTH = 70


def explode_rule_phrases(rules: DataFrame) -> DataFrame:
    """Return one row per rule and distinct non-empty phrase, ignoring rules of unknown tiers."""
    return (
        rules.filter(F.col("tier").isin(*RULE_TIERS))
        .selectExpr(
            "rule_no", "explode(array_distinct(phrases)) AS phrase", "tier", "category"
        )
        .filter("phrase <> ''")
    )


def _rule_precedence() -> Column:
    """Return a sort key that orders specific rules before fallback rules, then by ``rule_no``."""
    return F.expr(f"struct(array_position(array{RULE_TIERS}, tier), rule_no)")


@dataclass(frozen=True)
class Taxonomy:
    """Rule phrases from :func:`explode_rule_phrases`.

    If they fit in memory, ``entries`` holds a collected copy sorted by precedence.
    """

    phrases: DataFrame
    entries: pa.Table | None

    @classmethod
    def from_rules(cls, rules: DataFrame) -> "Taxonomy":
        phrases = explode_rule_phrases(rules)
        return cls(phrases, collect_word_list(phrases.orderBy(_rule_precedence())))

    def match(self, postings: DataFrame, list_phrases: bool = False) -> DataFrame:
        """Add the title's first matching rule as ``winner`` and optionally all matched ``phrases``.

        A taxonomy that fits in memory is applied row by row; a larger one falls back to joins.
        """
        if self.entries is None:
            return self._match_by_join(postings)
        match_columns = {"winner": first_match("title_lower", self.entries)}
        if list_phrases:
            match_columns["phrases"] = all_matches("title_lower", self.entries)
        return postings.withColumns(match_columns)

    def _match_by_join(self, postings: DataFrame) -> DataFrame:
        materialised_df = materialise(postings, "unclassified")
        titles = materialised_df.select("title_lower").distinct()
        matches = (
            find_contained_phrases(titles, self.phrases.select("phrase"))
            .join(self.phrases, "phrase")
            .groupBy("title_lower")
            .agg(
                F.min_by(
                    F.struct("rule_no", "tier", "category"), _rule_precedence()
                ).alias("winner"),
                F.collect_set("phrase").alias("phrases"),
            )
        )
        return salted_join(materialised_df, matches, ["title_lower"], "left")


def classify_titles(postings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``category`` and ``category_tier``. Phrases match as substrings, even within a word."""
    return with_sql_columns(
        taxonomy.match(postings),
        category=f"coalesce(winner.category, '{OTHER_CATEGORY}')",
        category_tier=f"coalesce(winner.tier, '{UNMATCHED_TIER}')",
    ).drop("winner", "phrases")


def rule_coverage(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the titles that match each rule phrase.

    ``n_won`` counts those classified by that rule, and ``n_lost`` those assigned another category.
    """
    match_counts = (
        Taxonomy.from_rules(rules)
        .match(postings.select("seq", "title_lower"), list_phrases=True)
        .select("winner", F.explode_outer("phrases").alias("phrase"))
        .groupBy("phrase", "winner")
        .count()
    )
    return (
        explode_rule_phrases(rules)
        .join(match_counts, "phrase", "left")
        .groupBy("rule_no", "phrase", "tier", "category")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_matched"),
            sum_where(F.col("winner.rule_no") == F.col("rule_no"), "count").alias(
                "n_won"
            ),
            sum_where(F.col("winner.category") != F.col("category"), "count").alias(
                "n_lost"
            ),
        )
    )


def check_anchors(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``agrees``, which flags titles that contain an anchor term of their category.

    The flag is null if the category has no anchor terms.
    """
    terms = anchors.selectExpr(
        "category", "filter(anchors, anchor -> anchor <> '') AS anchors"
    )
    return (
        join_lookup(postings, terms.filter("size(anchors) > 0"), ["category"], "left")
        .withColumn(
            "agrees", F.expr("exists(anchors, anchor -> contains(title_lower, anchor))")
        )
        .drop("anchors")
    )


def taxonomy_validation(
    postings: DataFrame, anchors: DataFrame, seed: int, rows_per_tier: int = 120
) -> DataFrame:
    """Sample classified titles from each tier for manual review, with their anchor check result."""
    titles = postings.select(
        "seq", "category_tier", "category", "title_clean", "title_lower"
    )
    sample = materialise(
        sample_per_group(titles, "category_tier", rows_per_tier, seed), "sample"
    )
    return check_anchors(
        sample.filter(F.col("category_tier") != UNMATCHED_TIER), anchors
    ).select(
        "seq",
        F.col("category_tier").alias("tier"),
        "category",
        F.substring("title_clean", 1, MAX_DISPLAY_TITLE_LENGTH).alias("title"),
        "agrees",
    )


def taxonomy_precision(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute the category-anchor agreement rate per tier and its unweighted mean across tiers.

    Anchors overlap with the rules, so this measures agreement rather than accuracy.
    """

    def build_metrics(*tiers: str) -> dict[str, Column]:
        in_tier = F.col("category_tier").isin(*tiers)
        n_checked = F.count_if(in_tier & F.col("agrees").isNotNull())
        n_agree = F.count_if(in_tier & F.col("agrees"))
        return {
            "n_postings": F.count_if(in_tier),
            "n_checked": n_checked,
            "n_agree": n_agree,
            "agreement": F.try_divide(n_agree, n_checked),
        }

    by_tier = {tier: build_metrics(tier) for tier in RULE_TIERS}
    specific, fallback = (metrics["agreement"] for metrics in by_tier.values())
    overall = build_metrics(*RULE_TIERS) | {
        "agreement": F.coalesce((specific + fallback) / 2, specific, fallback)
    }
    return aggregate_to_rows(
        check_anchors(postings, anchors), "tier", by_tier | {"all": overall}
    )
