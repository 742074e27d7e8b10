"""Derive token-level labels for the toxicity tagger from document-level labels.

A word or stem is a cue if it is far more frequent in toxic documents than in clean ones and the
difference is statistically significant. Cue words are labelled toxic in toxic documents but never
in clean ones, which teaches the tagger the contexts in which a cue is benign. No lexicon is needed,
so this works for any language with word delimiters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.corpus import bounded_sample, select_id_and_text, dedupe_by_id
from gigatlas.operators.frames import union_by_name
from gigatlas.operators.lookups import join_lookup
from gigatlas.operators.ranks import top_per_group
from gigatlas.sources.scratch import materialise

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_STEM_LENGTH = 5
_SEQUENCE_TOKENS = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training a toxicity model.

    Attributes:
        max_documents: Maximum number of labelled documents per class (toxic and clean).
        max_sequences: Maximum number of training sequences per stratum (with and without a cue).
            Only these are collected to the process that fits the tagger.
        min_ratio: Minimum ratio of a cue's frequency in toxic documents to that in clean ones.
        penalty: Strength of the tagger's L2 penalty.
        seed: Seed for both document and sequence sampling.
    """

    max_documents: int = 3_000
    max_sequences: int = 15_000
    min_ratio: float = 10.0
    penalty: float = 0.3
    seed: int = 42


def _stratified_sample(
    df: DataFrame, stratum_col: str, sample_hash: Column, size: int
) -> DataFrame:
    """Sample up to ``size`` rows per boolean stratum, weighted by the inverse sampling rate."""
    totals = {True: 0, False: 0} | dict(df.groupBy(stratum_col).count().collect())
    return union_by_name(
        bounded_sample(
            df.filter(F.col(stratum_col) == value), total, size, sample_hash
        ).withColumn("importance", F.lit(max(total / size, 1.0)))
        for value, total in totals.items()
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Materialise a labelled sample with ``doc_id``, ``text``, ``toxic`` and ``importance``.

    Labels other than 0 and 1 are ignored, and a document with conflicting labels counts as toxic.
    """
    texts_df = dedupe_by_id(select_id_and_text(docs))
    valid_labels_df = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    sample_df = _stratified_sample(
        materialise(valid_labels_df, "labels"),
        "toxic",
        sample_hash,
        config.max_documents,
    )
    return materialise(
        texts_df.join(F.broadcast(sample_df), "doc_id"), "labelled-documents"
    )


def _dedupe_by_minhash(sample: DataFrame) -> DataFrame:
    """Split documents into ``tokens`` and drop most near-duplicates with two MinHash passes.

    Otherwise every rare word in a heavily duplicated toxic document would be mistaken for a cue.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    tokens_df = sample.select("doc_id", "toxic", words.alias("tokens"))
    shingle = "get(tokens, at - 2), get(tokens, at - 1), token"
    for seed in (1, 2):
        minhash = F.expr(
            f"array_min(transform(tokens, (token, at) -> xxhash64({seed}, {shingle})))"
        )
        tokens_df = top_per_group(tokens_df, ["toxic", minhash], ["doc_id"], 1).drop(
            "rank"
        )
    return materialise(tokens_df, "labelled-tokens")


def _find_cue_words(tokens_df: DataFrame, min_ratio: float) -> DataFrame:
    """Return each ``word`` that is a cue or whose stem is, counting words once per document."""
    toxic_doc_id = "if(toxic, doc_id, NULL)"
    word_counts_df = materialise(
        tokens_df.selectExpr(
            "doc_id", "toxic", "explode(array_distinct(tokens)) AS word"
        )
        .groupBy("word")
        .agg(
            F.expr("count_if(toxic) AS toxic"),
            F.expr("count_if(NOT toxic) AS clean"),
            F.expr(f"min({toxic_doc_id}) AS first_doc"),
            F.expr(f"max({toxic_doc_id}) AS last_doc"),
        ),
        "labelled-words",
    )
    cues_df = word_counts_df.selectExpr(
        "*", f"explode(array(word, left(word, {_STEM_LENGTH}) || '*')) AS cue"
    )
    candidates_df = materialise(
        cues_df.groupBy("cue")
        .agg(
            F.expr("sum(toxic) AS toxic"),
            F.expr("sum(clean) AS clean"),
            F.expr("min(first_doc) < max(last_doc) AS is_shared"),
        )
        .filter("is_shared"),
        "cue-candidates",
    )
    n_toxic, n_clean = (
        n or 0 for n in word_counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)

    # Likelihood-ratio test, strict enough that fewer than one false positive is expected.
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    total_count = F.expr("toxic + clean")
    log_likelihood_ratio = toxic_count * F.log(
        toxic_count / total_count / toxic_prior
    ) + F.zeroifnull(clean_count * F.log(clean_count / total_count / (1 - toxic_prior)))
    significant_df = candidates_df.filter(
        (toxic_count / toxic_prior >= min_ratio * clean_count / (1 - toxic_prior))
        & (log_likelihood_ratio >= F.log1p(F.lit(candidates_df.count())))
    )
    return cues_df.join(significant_df, "cue", "left_semi").select("word").distinct()


def build_labelled_sequences(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    """Build short training sequences of ``tokens``, with ``tags`` and ``importance`` weights.

    ``sample`` is the output of :func:`sample_labelled_documents`. Sequences from toxic documents
    are dropped if they have no cue, since they may contain an unrecognised insult.
    """
    tokens_df = _dedupe_by_minhash(sample)
    cue_words_df = _find_cue_words(tokens_df, config.min_ratio)
    starts_expr = f"sequence(1, greatest(size(tokens), 1), {_SEQUENCE_TOKENS})"
    slices_expr = (
        f"transform({starts_expr}, start -> slice(tokens, start, {_SEQUENCE_TOKENS}))"
    )
    sequences_df = tokens_df.selectExpr(
        "doc_id", "toxic", f"posexplode({slices_expr}) AS (run, tokens)"
    )
    words_df = sequences_df.select("doc_id", "run", F.explode("tokens").alias("word"))
    sequence_cues_df = (
        join_lookup(words_df, cue_words_df, ["word"], spread_by="doc_id")
        .groupBy("doc_id", "run")
        .agg(F.collect_set("word").alias("cues"))
    )
    tagged_df = (
        join_lookup(
            sequences_df, sequence_cues_df, ["doc_id", "run"], "left", spread_by="run"
        )
        .withColumn("has_cue", F.col("cues").isNotNull())
        .filter("has_cue OR NOT toxic")
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "run")
    return _stratified_sample(
        tagged_df, "has_cue", sample_hash, config.max_sequences
    ).selectExpr(
        "tokens",
        "transform(tokens, token -> toxic AND array_contains(cues, token)) AS tags",
        "importance",
    )
