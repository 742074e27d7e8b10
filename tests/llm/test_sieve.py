import pytest

from gigatlas.llm import sieve


@pytest.mark.parametrize(
    ("n_words", "most_others"), [(1 << 20, 5), (100, 1_200), (1, 9_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, n_words, most_others, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", n_words)
    df = spark.range(10_000).selectExpr("id", "'clashing' AS word", "'too' AS bits")
    bloom_filter = sieve.Sieve.of(df.filter("id % 10 = 0").select("id"))
    filtered_df = bloom_filter.sift(df)
    assert bloom_filter.words.count() <= n_words and filtered_df.columns == df.columns
    assert filtered_df.filter("id % 10 = 0").count() == 1_000
    assert filtered_df.filter("id % 10 > 0").count() <= most_others


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert sieve.Sieve.of(spark.range(0)).sift(spark.range(100)).isEmpty()
