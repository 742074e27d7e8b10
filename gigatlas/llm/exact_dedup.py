"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Sentence hashes determine chunk boundaries, so identical passages produce identical chunks
regardless of position. Each chunk is identified by its hash. Chunks that share a hash are compared
byte for byte, and a hash with collisions is not trusted as an identifier. A document's recipe is
its list of chunk identifiers, and equal recipes guarantee equal texts.

Documents are never shuffled. Hashes are counted first, since a unique hash needs no verification.
Each task shuffles the bytes of any other chunk at most once, however many of its documents contain
it, and later stages shuffle only recipes.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.corpus import select_id_and_text, dedupe_by_id, exclude_ids
from gigatlas.llm.sieve import Sieve
from gigatlas.operators.lookups import join_lookup, join_materialised
from gigatlas.sources.scratch import materialise

_OTHER_WHITE_SPACE = "\t\n\v\f\r"
# Latin, Devanagari and ideographic.
_FULL_STOPS = ".।。"
_COLLISIONS_TYPE = "array<struct<position int, chunk binary>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and hashing settings. They do not affect which texts are considered duplicates.

    Attributes:
        mean_sentences: Approximate average number of sentences per chunk.
        max_bytes: Maximum chunk size. Longer chunks, as in text without full stops, are split.
        hash_bits: Number of bits in a chunk hash.
    """

    mean_sentences: int = 12
    max_bytes: int = 8_192
    hash_bits: int = 64


def _replace_chars(texts: DataFrame, replacements: dict[str, str]) -> DataFrame:
    """Replace single characters. Split-and-join is much faster than a regex or ``replace``."""
    text = F.col("text")
    for character, replacement in replacements.items():
        replaced = F.concat_ws(replacement, F.split(text, re.escape(character)))
        texts = texts.withColumn(
            "text", F.when(text.contains(character), replaced).otherwise(text)
        )
    return texts


def _normalise_whitespace(texts: DataFrame) -> DataFrame:
    """Collapse each run of ASCII whitespace into a single space."""
    text = F.col("text")
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(text, "  +", " ")
    ).otherwise(text)
    return _replace_chars(texts, dict.fromkeys(_OTHER_WHITE_SPACE, " ")).withColumn(
        "text", collapsed
    )


def _mark_sentence_boundaries(texts: DataFrame) -> DataFrame:
    """Normalise whitespace, compute ``text_sha256``, then insert a newline after each sentence."""
    hashed_df = _normalise_whitespace(texts).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    return _replace_chars(hashed_df, {stop: f"{stop}\n" for stop in _FULL_STOPS})


def _chunk_list(chunking: ChunkingConfig) -> Column:
    """Split text from :func:`_mark_sentence_boundaries` into ordered, non-empty binary chunks."""
    max_bytes = F.lit(chunking.max_bytes)

    def mark_boundary(sentence: Column) -> Column:
        ends_passage = F.xxhash64(sentence) % chunking.mean_sentences == 0
        return F.when(ends_passage, F.concat(sentence, F.lit("\n"))).otherwise(sentence)

    def split_by_size(passage: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(passage), max_bytes)
        return F.transform(starts, lambda start: F.substr(passage, start, max_bytes))

    # Normalised text has no newlines, so they can safely delimit sentences and then passages.
    passages = F.split(
        F.concat_ws("", F.transform(F.split("text", "\n"), mark_boundary)), "\n"
    )
    return F.flatten(
        F.transform(F.array_remove(passages, "").cast("array<binary>"), split_by_size)
    )


def _hash(chunk: Column, chunking: ChunkingConfig) -> Column:
    return F.shiftright(F.xxhash64(chunk), 64 - chunking.hash_bits)


def split_into_chunks(
    texts: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode each text into binary ``chunk`` rows with their ``position`` and ``hash``.

    Whitespace is normalised first. Concatenating the chunks in order gives the normalised text.
    """
    exploded = F.posexplode(_chunk_list(chunking)).alias("position", "chunk")
    chunk_hash = _hash(F.col("chunk"), chunking)
    return (
        _mark_sentence_boundaries(texts)
        .select("doc_id", exploded)
        .withColumn("hash", chunk_hash)
    )


def _chunks_to_verify(
    texts: DataFrame, hashed_df: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return all chunks with a duplicate hash, plus a few false positives.

    Texts without such chunks are not re-chunked.
    """
    exploded_df = hashed_df.select("doc_id", F.explode("hashes").alias("hash"))
    hash_filter = Sieve.of(
        exploded_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    doc_filter = Sieve.of(hash_filter.sift(exploded_df).select("doc_id"))
    return hash_filter.sift(split_into_chunks(doc_filter.sift(texts), chunking))


def _ambiguous_hashes(cut: DataFrame) -> DataFrame:
    """Return the colliding hashes: those shared by chunks with different bytes."""
    counts_df = cut.select("hash", "chunk").distinct().groupBy("hash").count()
    return materialise(counts_df.filter("count > 1").select("hash"), "ambiguous-hashes")


def recipes(texts: DataFrame, chunking: ChunkingConfig = ChunkingConfig()) -> DataFrame:
    """Compute and materialise the ``recipe`` and ``text_sha256`` of each text.

    A recipe holds the ordered ``hashes`` of the text's chunks. A colliding hash does not identify
    a chunk, so ``clashes`` records the position and bytes of each affected chunk.
    """
    hashes = F.transform(_chunk_list(chunking), lambda chunk: _hash(chunk, chunking))
    hashed_df = _mark_sentence_boundaries(texts).select(
        "doc_id", "text_sha256", hashes.alias("hashes")
    )
    hashed_df = materialise(hashed_df, "chunk-hashes")
    unverified_df = _chunks_to_verify(texts, hashed_df, chunking)
    colliding_hashes_df = _ambiguous_hashes(unverified_df)
    if colliding_hashes_df.isEmpty():
        verified_df = hashed_df.withColumn(
            "clashes", F.lit(None).cast(_COLLISIONS_TYPE)
        )
    else:
        collisions_df = (
            join_materialised(
                unverified_df, colliding_hashes_df, ["hash"], spread_by="doc_id"
            )
            .groupBy("doc_id")
            .agg(F.expr("sort_array(collect_list(struct(position, chunk))) AS clashes"))
        )
        verified_df = materialise(
            hashed_df.join(collisions_df, "doc_id", "left"), "recipes"
        )
    return verified_df.selectExpr(
        "doc_id", "text_sha256", "struct(hashes, clashes) AS recipe"
    )


def _groups(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    recipes_df = recipes(texts, chunking)
    dup_groups_df = (
        recipes_df.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return join_lookup(
        recipes_df, dup_groups_df, ["recipe"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace into
    one space. The document with the smallest ``doc_id`` in each group is kept. Null text is treated
    as empty, null and duplicate ids are handled as in :func:`~gigatlas.llm.corpus.dedupe_by_id`,
    and empty input returns no rows.
    """
    return _groups(dedupe_by_id(select_id_and_text(docs)), chunking)


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    deduped_df = dedupe_by_id(docs)
    duplicates_df = _groups(select_id_and_text(deduped_df), chunking).filter("NOT kept")
    return exclude_ids(deduped_df, duplicates_df.select("doc_id"))
