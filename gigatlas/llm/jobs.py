"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.llm import (
    boilerplate,
    collocations,
    exact_dedup,
    mixing,
    packing,
    simhash,
    token_counts,
    top_k,
    toxicity,
    warc,
)
from gigatlas.llm.corpus import sanitised_text
from gigatlas.llm.token_shards import write_token_shards
from gigatlas.sources.scratch import materialise, new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SHARD_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2_048
CONTEXT_TOKENS = 4_096

# The curated domains and their sources. Every other source is web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11", "src12"),
}
# Matches the corpus's total token count, but downsamples web and English text.
TRAINING_MIX = mixing.MixtureConfig(
    {
        "domain": {"web": 0.4, "books": 0.2, "news": 0.2, "science": 0.2},
        "lang": {"en": 3.0},
        "source": {},
    }
)
# The largest mixture with the same proportions that repeats no document.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, share=None, max_epochs=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def domain_of_source() -> Column:
    source = F.col("source").cast("string")
    cases = (
        F.when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def is_held_out() -> Column:
    """Flag the test split: the third of the documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces that fit a training sequence, and checksum their token ids."""
    tokenizer_path = tokenizer_file(BYTE_BPE, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces.select(*pieces.columns[:-1], F.crc32("ids").alias("ids_crc32"), "ids")


def pack_training_pieces(pieces: DataFrame, n_documents: int) -> DataFrame:
    """Pack :func:`build_training_pieces` output into sequences, salting shared ids by checksum."""
    return packing.pack_best_fit(
        pieces, SEQUENCE_TOKENS, n_documents, spread_by=["ids_crc32"]
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove boilerplate lines repeated across its site."""
    text = boilerplate.extract_visible_text(sanitised_text("html")).alias("text")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", sanitised_text("url"), text
    )
    return boilerplate.remove_boilerplate(materialise(pages, "page-texts"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document sample in the training mix of domains, languages and sources."""
    docs = read_table(spark, data_dir, "documents")
    samples = mixing.plan_mixture(docs, TRAINING_MIX, domain=domain_of_source())
    levels = (
        F.col("path")[i].alias(level) for i, level in enumerate(TRAINING_MIX.weights)
    )
    return samples.select("doc_id", *levels, *samples.drop("doc_id", "path").columns)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in the context window."""
    docs = read_table(spark, data_dir, "documents")
    n_tokens = token_counts.total_tokens()
    return token_counts.count_prefix_tokens(
        docs, tokenizer_file(PIECE_BPE, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_chars(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read them back and return per-document metadata."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        out_dir or new_scratch_path(spark, "token-shards"),
        tokenizer_file(BYTE_BPE, tokenizer_dir),
        SHARD_END_ID,
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_training_pieces(
        build_training_pieces(docs, tokenizer_dir).drop("ids"), docs.count()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vector = top_k.quantise("embedding", scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k.top_inner_products(vectors, queries, k=5)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return per-record metadata."""
    path = out_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    return warc.read_archives(spark, path).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))
