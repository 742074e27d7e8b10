"""Tests that cleaning and publishing avoid unnecessary computation, shuffles and writes."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from gigatlas.functions import text
from gigatlas.operators import cleaning, tfidf
from gigatlas.operators.key_filters import KeyFilter
from gigatlas.plans import preparation
from gigatlas.settings import SPRING_2024
from gigatlas.sources.scratch import materialise
from tests.support import (
    RULES,
    column,
    make_df,
    make_input_table,
    make_raw_postings,
    collect_records,
)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_timestamp_is_parsed_once_across_multiple_filters(spark):
    raw_df = materialise(
        make_raw_postings(spark, [{}, {"published_date": "soon"}]), "raw"
    )
    usable_df = cleaning.parse_timestamps(raw_df).filter("usable")
    dates_df = (
        cleaning.derive_columns(usable_df, SPRING_2024)
        .filter("ts_reliable")
        .select("post_date")
    )
    assert get_optimized_plan(dates_df).count("RLIKE") == 1
    assert [str(day) for (day,) in dates_df.collect()] == ["2024-03-01"]


def test_terms_match_token_pattern_without_higher_order_functions(spark):
    # Synthetic titles that place a wide range of characters inside, between and apart from words.
    chars = map(chr, [*range(0x250), 0x301, 0x2028, 0x4E2D, 0x1D400, 0x1F600])
    titles = [
        None,
        "",
        " ",
        "a",
        "the",
        *(f"ab{c}cd {c} the {c}{c} x{c} need" for c in chars),
    ]
    titles_df = materialise(make_df(spark, zip(titles), "title_lower string"), "titles")
    tokens_expr = (
        f"regexp_extract_all(title_lower, r'{text.SEARCH_TOKEN_PATTERN}', 0) AS tokens"
    )
    terms_df = tfidf.with_terms(titles_df.selectExpr("*", tokens_expr), ("need",))
    assert "lambdafunction" not in get_optimized_plan(terms_df)
    for row in collect_records(terms_df):
        words = row["tokens"] and [
            word for word in row["tokens"] if word not in ("the", "need")
        ]
        assert row["terms"] == (
            words and words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        )


def test_cleaning_writes_no_intermediate_copy_of_postings(spark, tmp_path, monkeypatch):
    make_raw_postings(spark, [{}, {}, {"link": "link-1"}]).write.parquet(
        f"{tmp_path}/postings.parquet"
    )
    make_input_table(spark, "category_rules", RULES).write.parquet(
        f"{tmp_path}/category_rules.parquet"
    )
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.extend(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert column(preparation.clean_postings(spark, str(tmp_path)), "seq") == [1, 2]
    assert written_columns.count("title") == 1


def test_key_filter_finds_all_duplicates_using_40_bit_hashes(spark, monkeypatch):
    df = spark.range(1_000).selectExpr("id AS seq", "xxhash64(id % 990) AS key_hash")
    build_spy = Mock(side_effect=KeyFilter.of)
    monkeypatch.setattr(KeyFilter, "of", build_spy)
    candidates_df = KeyFilter.of_repeated(df, df.key_hash).passing(df, df.key_hash)
    assert column(candidates_df, "seq") == [*range(10), *range(990, 1_000)]
    assert all(
        0 <= row["_hash"] < 1 << 40
        for row in collect_records(build_spy.call_args.args[0])
    )
