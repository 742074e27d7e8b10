"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema,
including any extra columns. Null text is treated as empty, a null language or source as unknown,
and empty input produces empty output. Exact deduplication also drops rows with a null id and
keeps only one row per id.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gigatlas.llm import exact_dedup, jobs, mixing, simhash, toxicity
from gigatlas.sources import folders, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokens: int | None = None
) -> DataFrame:
    """Sample the training mix without replacement, to avoid reintroducing duplicates.

    If no ``tokens`` budget is given, return the largest mix that satisfies the domain weights.
    """
    mix_config = replace(jobs.SINGLE_EPOCH_MIX, tokens=tokens)
    return mixing.mix_documents(docs, mix_config, domain=jobs.domain_of_source())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence and sequence offset."""
    return jobs.pack_training_pieces(jobs.build_training_pieces(docs), docs.count())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, tokens: int | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet.

    ``tokens`` is the token budget for :func:`mix_sources`. Once a stage's output is written, its
    scratch tables and the previous stage's output are deleted.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        run_stage = partial(stage, tokens=tokens) if stage is mix_sources else stage
        path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            run_stage(spark, docs, sf_dir).write.parquet(path)
        if previous_path:
            folders.delete_path(spark, previous_path)
        docs = spark.read.parquet(path)
        previous_path = path
    return docs
