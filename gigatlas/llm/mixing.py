"""Mix sources to target weights with hierarchical token budgets, using only Spark SQL.

Documents are grouped into a tree, by default by domain, language and source. The token budget is
allocated top-down: each node splits its budget among its children by weight. A child's supply is
capped by the epoch limit, and any shortfall is redistributed to its siblings. Only a shortfall that
no sibling can cover moves to the parent's siblings, so weights near the root take priority.

Each leaf then fills its budget from a prefix of its document stream, which repeats its documents
with a new seeded shuffle every epoch. Increasing the budget therefore only adds documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.llm.corpus import dedupe_by_id, sanitised_text
from gigatlas.operators.lookups import join_lookup
from gigatlas.operators.ranks import running_totals
from gigatlas.sources.scratch import materialise

UNKNOWN = "unknown"
_DOCUMENTS_PER_BUCKET = 128
# Absorbs floating-point error, so a budget equal to a leaf's token count is not one token short.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    Attributes:
        weights: Maps each level's column, root first, to the weights of its values relative to
            their siblings. A key is either a value or a path such as ``"web/en"`` that targets a
            single node. Weights default to 1, and a weight of 0 excludes the node.
        tokens: The token budget, or None to use ``share`` of the corpus's tokens.
        share: See ``tokens``; values above 1 oversample. If also None, the budget is the largest
            that satisfies the first level's weights, which exhausts its most constrained node.
        max_epochs: Maximum number of times a document can be sampled.
        seed: Random seed for shuffling documents within each leaf.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float | None = 1.0
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        budgets = self.tokens or 0, self.share or 0
        if not all(0 <= value < math.inf for value in (*weights, *budgets)):
            raise ValueError("weights and budgets must be finite and not negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")


def approx_token_count() -> Column:
    """Estimate the token count as the number of words plus one end-of-text token."""
    return F.regexp_count(sanitised_text(), F.lit(r"\S+")) + 1


def _weight(weights: Mapping[str, float], depth: int) -> Column:
    """Look up the weight of the node at ``depth`` in a row's ``path``."""
    if not weights:
        return F.lit(1.0)
    weight_map = F.create_map(
        *(F.lit(item) for key in weights for item in (key, float(weights[key])))
    )
    full_path = F.concat_ws("/", F.slice("path", 1, depth))
    return F.coalesce(
        weight_map[full_path], weight_map[F.element_at("path", depth)], F.lit(1.0)
    )


def _allocate_budgets(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: ``budget = min(supply, rate * weight)``.

    As the rate rises, children are exhausted in order of ``supply / weight``. Each possible prefix
    of exhausted children implies a candidate rate for the rest; the correct rate is the maximum.
    """
    joined = children.join(parents.toDF("parent", "available"), "parent")
    nodes = materialise(
        joined.withColumn("runs_out", F.expr("supply / weight")), "mixture-nodes"
    )
    rate_sql = (
        "(available - supply_below) / greatest(weight_total - weight_below, weight)"
    )
    rates = (
        running_totals(nodes, ["parent"], "runs_out", ["supply", "weight"])
        .groupBy("parent")
        .agg(F.expr(f"max({rate_sql}) AS rate"))
    )
    return nodes.join(rates, "parent").selectExpr(
        "path", "least(supply, rate * weight) AS budget"
    )


def compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``n_docs``, ``leaf_tokens`` and ``leaf_budget`` for each included leaf ``path``."""
    depths = range(1, len(config.weights) + 1)
    leaves = materialise(
        doc_sizes.groupBy("path")
        .agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("leaf_tokens"))
        .withColumn("weights", F.array(*map(_weight, config.weights.values(), depths))),
        "mixture-leaves",
    )
    active_leaves = leaves.filter("array_min(weights) > 0")

    def aggregate_level(depth: int) -> DataFrame:
        return (
            active_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(
                (F.sum("leaf_tokens") * config.max_epochs).alias("supply"),
                F.max(F.element_at("weights", depth)).alias("weight"),
            )
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )

    if config.tokens is None and config.share is None:
        budgets = (
            aggregate_level(1)
            .groupBy("parent")
            .agg(F.expr("min(supply / weight) * sum(weight)"))
        )
    else:
        target_tokens = F.coalesce(
            F.lit(config.tokens), F.sum("leaf_tokens") * F.lit(config.share)
        )
        budgets = leaves.groupBy(F.slice("path", 1, 0)).agg(
            target_tokens.cast("double")
        )
    for depth in depths:
        budgets = _allocate_budgets(aggregate_level(depth), budgets)
    budget_sql = f"least(floor(budget * (1 + {_ROUNDING_TOLERANCE})), leaf_tokens * {config.max_epochs})"
    return active_leaves.join(budgets, "path").selectExpr(
        "path", "n_docs", "leaf_tokens", f"{budget_sql} AS leaf_budget"
    )


def _with_stream_positions(samples: DataFrame) -> DataFrame:
    """Add ``position``, each sample's token offset in its leaf's stream.

    Each epoch is range-bucketed by the random sort key ``lot``, so no task sorts a whole leaf.
    """
    n_buckets = f"ceil(n_docs / {_DOCUMENTS_PER_BUCKET})"
    bucketed = samples.withColumn(
        "bucket", F.expr(f"floor((lot / pow(2, 64) + 0.5) * {n_buckets})")
    )
    keys = ["path", "epoch", "bucket"]
    sizes = materialise(
        bucketed.groupBy(*keys).agg(F.sum("n_tokens").alias("n")), "buckets"
    )
    offsets = running_totals(sizes, ["path", "epoch"], "bucket").select(
        *keys, "n_below"
    )
    running_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*keys).orderBy("lot", "doc_id")
    )
    return bucketed.join(offsets, keys).withColumn(
        "position", F.expr("epoch * leaf_tokens + n_below - n_tokens") + running_tokens
    )


def _plan_mixture(
    deduped: DataFrame, config: MixtureConfig, derived_cols: Mapping[str, Column]
) -> DataFrame:
    n_tokens = derived_cols.get("n_tokens", approx_token_count())
    levels = (derived_cols.get(level, F.col(level)) for level in config.weights)
    path = F.array(
        *(F.coalesce(level.cast("string"), F.lit(UNKNOWN)) for level in levels)
    )
    token_counts = deduped.select(
        "doc_id", path.alias("path"), n_tokens.cast("bigint").alias("n_tokens")
    )
    doc_sizes = materialise(token_counts, "document-sizes").filter("n_tokens > 0")
    leaf_budgets = compute_leaf_budgets(doc_sizes, config).filter("leaf_budget > 0")
    samples = (
        join_lookup(doc_sizes, leaf_budgets, ["path"], spread_by="doc_id")
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0, int((leaf_budget - 1) div leaf_tokens)))"),
        )
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", "doc_id"))
    )
    return (
        _with_stream_positions(samples)
        .filter("position < leaf_budget")
        .select(
            *("doc_id", "path", "epoch", "position", "n_tokens"),
            F.expr("least(n_tokens, leaf_budget - position) AS tokens_used"),
            "leaf_budget",
        )
    )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, **derived_cols: Column
) -> DataFrame:
    """Return one row per document sample, with its leaf ``path``, ``epoch`` and ``position``.

    A document is sampled if its stream position is within ``leaf_budget``. ``tokens_used`` sums to
    that budget and is less than ``n_tokens`` only for a leaf's last sample. Budgets are capped at
    the available supply. Each level is read from the column of the same name unless overridden in
    ``derived_cols``, which may also supply ``n_tokens`` (default: :func:`approx_token_count`).

    By default, a null or empty text counts as one token. Documents with a zero or null count are
    excluded. Null levels become ``"unknown"``, and null and duplicate ids are handled by
    :func:`~gigatlas.llm.corpus.dedupe_by_id`. Ties in the random order are broken by ``doc_id``.
    Empty input returns no rows.
    """
    return _plan_mixture(dedupe_by_id(docs), config, derived_cols)


def mix_documents(
    docs: DataFrame, config: MixtureConfig, **derived_cols: Column
) -> DataFrame:
    """Return untruncated documents with all columns, once per sample in :func:`plan_mixture`."""
    deduped = dedupe_by_id(docs)
    samples = _plan_mixture(deduped, config, derived_cols).select("doc_id")
    full_rows = deduped.select("doc_id", F.struct("*").alias("row"))
    return join_lookup(full_rows, samples, ["doc_id"], spread_by="doc_id").select(
        "row.*"
    )
