import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gigatlas.llm import collocations, jobs, misra_gries, ngrams, sql
from gigatlas.llm.collocations import MiningConfig
from gigatlas.operators import lookups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_duckdb_query,
    generate_text,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows, make_df, collect_by_key

# Synthetic corpus: random text from a small vocabulary, fixed phrases and potential false matches.
DOCS = [
    *(("en", generate_text(n, 150, vocabulary=9)) for n in range(12)),
    *(
        (lang, "New York\tCity, new  YORK city! Été été")
        for lang in ("fr", None, "und") * 4
    ),
    *[("fr", "ha ha ha ha ha. new york\nnew\ryork no\xa0break here")] * 3,
    ("de", None),
]


def count_ngrams(docs, max_words=4):
    counts = Counter()
    for lang, text in docs:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    (lang or "und", " ".join(words[start:end])) for end in ends
                )
    return counts


def rank_collocations_reference(docs, min_count, per_lang):
    counts = count_ngrams(docs)
    candidates = {
        key: freq for key, freq in counts.items() if " " in key[1] and freq >= min_count
    }
    rows = []
    for (lang, phrase), freq in candidates.items():
        containing_phrase_counts = (
            n
            for (other_lang, other_phrase), n in candidates.items()
            if other_lang == lang
            and other_phrase != phrase
            and f" {phrase} " in f" {other_phrase} "
        )
        if any(100 * n >= 80 * freq for n in containing_phrase_counts):
            continue
        words = phrase.split(" ")
        split_counts = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * freq // sum(pair))
        rows.append(
            (
                lang,
                phrase,
                freq,
                left,
                right,
                counts[lang, ""],
                2_000_000 * freq // (left + right),
            )
        )
    ranks, ranked = Counter(), set()
    for lang, *row in sorted(rows, key=lambda row: (-row[6], -row[2], row[1].encode())):
        ranks[lang] += 1
        ranked.add((lang, ranks[lang], *row))
    return {row for row in ranked if row[1] <= per_lang}


@given(
    st.lists(st.lists(st.integers(0, 400) | st.integers(0, 3)), min_size=1),
    st.integers(1, 20),
)
def test_merged_summary_is_bounded_and_retains_frequent_keys(partitions, threshold):
    exact = Counter(key for partition in partitions for key in partition)
    capacity = misra_gries.capacity_for(exact.total(), threshold)
    key_counts = (
        np.unique(np.array(partition, np.uint32), return_counts=True)
        for partition in partitions
    )
    summaries = [
        misra_gries.merge([misra_gries.Summary(*pair)], capacity) for pair in key_counts
    ]
    merged = misra_gries.merge_stream(summaries, capacity)

    estimates = dict(zip(merged.keys.tolist(), merged.counts.tolist()))
    assert len(estimates) <= capacity and merged.error < threshold
    assert all(
        0 <= count - estimates.get(key, 0) <= merged.error
        for key, count in exact.items()
    )
    assert {key for key in exact if exact[key] >= threshold} <= set(
        merged.may_reach(threshold)
    )


def test_merge_retains_key_seen_once_per_partition_among_rare_keys():
    partitions = (np.append(np.arange(1_000) + 1_000 * i + 1, 0) for i in range(30))
    summaries = (
        misra_gries.Summary(keys, np.ones(1_001, np.int8)) for keys in partitions
    )
    merged = misra_gries.merge_stream(
        summaries, misra_gries.capacity_for(30 * 1_001, 30)
    )
    assert merged.error > 0 and merged.may_reach(30).tolist() == [0]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["en", "fr"]), edge_case_text_strategy)),
    st.integers(1, 40),
)
def test_ngram_counts_are_exact_and_hashes_consistent_for_any_block_size(
    docs, block_bytes
):
    rows = [{"group": lang.encode(), "text": f"{text}\n"} for lang, text in docs]
    actual, hash_by_phrase = Counter(), {}
    for block in ngrams.iter_blocks(
        [pa.RecordBatch.from_pylist(rows)] if rows else [], 4, block_bytes
    ):
        for hashed in block.hashed(4):
            for row in block.spelled(*hashed).to_pylist():
                phrase = row["group"].decode(), row["phrase"].decode()
                actual[phrase] += row["count"]
                assert hash_by_phrase.setdefault(phrase, row["key"]) == row["key"]
    assert actual == count_ngrams(docs)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffle"])
def test_collocations_match_reference(spark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(collocations, "_LISTS_MERGED_AT_ONCE", 2)
    docs = make_df(spark, DOCS, "lang string, text string")
    actual = collocations.find_collocations(
        docs, MiningConfig(3, 4, 200, 2_000), per_lang=40
    ).collect()
    assert set(map(tuple, actual)) == rank_collocations_reference(DOCS, 3, 40)
    assert {row.phrase for row in actual if row.lang == "und"} == {
        "new york city",
        "Été été",
    }


def test_shuffle_path_prunes_rare_phrases_across_many_batches(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [*DOCS, *(("en", generate_text(n, 40)) for n in range(60))]
    docs = make_df(session, rows, "lang string, text string")
    spy = Mock(side_effect=collocations._occurrences)
    monkeypatch.setattr(collocations, "_occurrences", spy)
    actual = collocations.frequent_phrases(
        docs, MiningConfig(5, 4, 1_500, 4_000)
    ).collect()
    counts = count_ngrams(rows)
    assert {(lang, phrase): n for lang, phrase, n in actual} == {
        key: n for key, n in counts.items() if n >= 5
    }
    materialised_phrases = (
        spy.side_effect(*spy.call_args.args).select("group", "phrase").distinct()
    )
    assert materialised_phrases.count() < len(counts) / 5


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffle"])
def test_counts_are_exact_with_hash_collisions_and_edge_case_rows(
    odd_docs, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        collocations, "_keys", lambda hashes, _: (hashes % 7).view(np.int64)
    )
    actual = collect_by_key(
        collocations.frequent_phrases(odd_docs, MiningConfig(3, 2)), "lang", "phrase"
    )
    counts = count_ngrams(
        [(lang, text) for _, text, lang, *_ in EDGE_CASE_ROWS], max_words=2
    )
    assert {key: row["count"] for key, row in actual.items()} == {
        key: count for key, count in counts.items() if count >= 3
    }


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**17
    counts = {"": 90, "a": 50, "b": 60, "c": 45, "a b": 25, "b c": 20, "a b c": 16}
    rows = [("en", phrase, count * scale) for phrase, count in counts.items()]
    counts_df = make_df(spark, rows, "lang string, phrase string, count bigint")
    scored = collocations.score_phrases(counts_df)
    assert {
        row.phrase: (row.l // scale, row.r // scale, row.score)
        for row in scored.collect()
    } == {
        "a b": (50, 60, 454_545),
        "a b c": (50, 20, 457_142),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert collocations.find_collocations(no_docs).isEmpty()


def test_job_matches_sql(spark, data_dir):
    expected = run_duckdb_query(
        sql.statement("top_collocations"), data_dir, "documents"
    )
    assert expected.num_rows > 100
    assert_same_rows(jobs.top_collocations(spark, data_dir), expected)
