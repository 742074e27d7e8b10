"""All credentials in these tests are fake; most are derived from hashes of small integers."""

import random
from hashlib import sha256

import pytest
import regex
from pyspark.sql import functions as F

from gigatlas.llm import secret_scan
from gigatlas.llm.secret_scan import SecretScanner
from tests.llm.corpora import LONG_TEXT, generate_text
from tests.support import column, make_df, collect_by_key, collect_records

FILES_SCHEMA = "doc_id bigint, file string, text string"


def make_labeled_example(n):
    """Return a (path, text, is_secret) example whose text contains one candidate."""
    digest, (word1, word2, word3) = (
        sha256(str(n).encode()).hexdigest(),
        generate_text(n, 3, 50).split(),
    )
    letters = digest.translate(str.maketrans("0123456789", "qwxzjvhgpy"))
    return [
        ("app/main.py", f'{word1} token = "{digest[:40]}" {word2}', True),
        ("app/main.py", f'{word1} commit = "{digest[:40]}" {word2}', False),
        ("tests/main.py", f'{word1} token = "{digest[:40]}" {word2}', False),
        ("app/main.py", f"password={letters[:6]}_{letters[6:12]} {word3}", True),
        ("app/main.py", f"password={word1}_{word2} {word3}", False),
        ("app/main.py", f"{word1} {int(digest, 16) % 10**16:016} {word2}", False),
    ][n % 6]


def make_files_df(spark, doc_ids):
    return make_df(
        spark, [(n, *make_labeled_example(n)[:2]) for n in doc_ids], FILES_SCHEMA
    )


@pytest.fixture(scope="module")
def dictionary(spark):
    texts = [(n, "", generate_text(n, 2_000, 50)) for n in range(2)]
    return secret_scan.build_dictionary(make_df(spark, texts, FILES_SCHEMA))


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = secret_scan.find_candidates(
        make_files_df(spark, range(600)), F.col("file")
    )
    return candidates_df.withColumn("is_secret", F.expr("doc_id % 3 = 0"))


@pytest.fixture(scope="module")
def scanner(findings, dictionary):
    return SecretScanner.fit(findings, dictionary, max_findings=500)


def test_candidates_include_offsets_and_context(spark):
    expected = ["s3cr3t!x", "hunter22", "Ab1" * 8, "bare-value"]
    text = f"é😀 key = '{expected[0]}' db://me:{expected[1]}@host antidisestablishmentarianism\n"
    text += f"{expected[2]}, https://example.com a={expected[3]}; short=abc"
    candidates_df = secret_scan.find_candidates(
        make_df(spark, [(1, None, text)], FILES_SCHEMA), F.col("file")
    )
    rows = sorted(collect_records(candidates_df), key=lambda row: row["start"])
    assert [row["candidate"] for row in rows] == expected
    assert [text[row["start"] : row["end"]] for row in rows] == expected
    context = [rows[0][name] for name in ("path", "before", "after")]
    assert context == ["", "é😀 key = '", text[rows[0]["end"] :][:60]]


def test_candidates_and_context_match_text_slices(spark):
    parts = ["awsSecretAccessKey", " = ", "=", ":", "\t", "  ", '"', "é😀", "abcd@"]
    parts += ["x" * 70, "Ab1" * 3]
    texts = ["".join(random.Random(n).choices(parts, k=40)) for n in range(150)]
    texts += [":abcd@" * 40, 'password =  "Hunter22!xy"', "password:\t\tHunter22!xy"]
    docs = make_df(spark, [(n, "", text) for n, text in enumerate(texts)], FILES_SCHEMA)
    actual = sorted(
        map(tuple, secret_scan.find_candidates(docs, F.col("file")).collect())
    )
    assert actual == [
        (
            n,
            "",
            *match.span(),
            match[0],
            text[: match.start()][-60:],
            text[match.end() :][:60],
        )
        for n, text in enumerate(texts)
        for match in regex.finditer(secret_scan.CANDIDATE_PATTERN, text, regex.ASCII)
    ]
    assert [row[4] for row in actual[-2:]] == ["Hunter22!xy"] * 2


def test_features_match_hand_computed_values(spark):
    finding = (
        "conf/test.env",
        "getUser42_xqz",
        "sha of the apiKey: '",
        "' for example",
    )
    findings_df = make_df(
        spark, [finding], "path string, candidate string, before string, after string"
    )
    dictionary_df = make_df(spark, zip(["get", "User", "user", None]), "word string")
    (row,) = collect_records(secret_scan.with_features(findings_df, dictionary_df))
    counts = {"digits": 2, "capitals": 1, "symbols": 1, "hex_digits": 4, "repeats": 0}
    counts |= {"case_transitions": 2, "digit_transitions": 1, "symbol_transitions": 1}
    ratios = {
        name: count / 13 for name, count in {**counts, "dictionary_coverage": 7}.items()
    }
    true_flags = ["path_is_settings", "path_is_sample", "is_assigned", "is_quoted"]
    true_flags += ["credential_name", "credential_before", "harmless_after"]
    expected = (
        dict.fromkeys(row["features"], 0)
        | dict.fromkeys(true_flags, 1)
        | ratios
        | {"length": 13}
    )
    assert row["features"] == pytest.approx(expected)


def test_dictionary_contains_non_candidate_words_shared_by_distinct_texts(spark):
    texts = ["Été x9y of rare rare the pin='qzjxkv'"] * 3
    texts += ["été! x9y of THE key='qzjxkv'", None]
    docs = make_df(spark, [(n, "", text) for n, text in enumerate(texts)], FILES_SCHEMA)
    assert column(secret_scan.build_dictionary(docs), "word", "word") == ["the", "été"]


def test_context_path_and_dictionary_each_remove_false_positives_on_holdout(
    spark, scanner
):
    holdout_ids = range(600, 900)
    predictions = collect_by_key(
        scanner.scan(make_files_df(spark, holdout_ids), F.col("file")), "doc_id"
    )
    assert {n: row["is_secret"] for n, row in predictions.items()} == {
        n: make_labeled_example(n)[2] for n in holdout_ids
    }


def test_scans_edge_case_rows_and_redacts_findings(odd_docs, no_docs, scanner):
    _, secret_text, _ = make_labeled_example(6_000)
    blob = "QmFzZTY0" * 40_000
    text_col = F.when(
        F.col("doc_id").isin(5, 8), F.concat("text", F.lit(f" {secret_text}"))
    )
    text_col = text_col.when(F.col("doc_id") == 4, blob).otherwise(F.col("text"))
    docs = odd_docs.withColumn("text", text_col)
    rows = collect_by_key(
        secret_scan.redact_findings(scanner.scan(docs, F.col("source"))), "doc_id"
    )
    assert set(rows) == {4, 5, 8}
    assert (rows[4]["start"], rows[4]["end"]) == (0, len(blob))
    assert (
        rows[8]["is_secret"]
        and rows[8]["start"] == len(LONG_TEXT) + secret_text.index('"') + 2
    )
    assert rows[5]["preview"] == secret_text.split('"')[1][:2] + "***"
    assert scanner.scan(no_docs, F.col("source")).collect() == []


@pytest.mark.parametrize("condition", ["NOT is_secret", "false"])
def test_flags_all_candidates_when_training_data_lacks_a_class(
    spark, findings, dictionary, condition
):
    fallback_scanner = SecretScanner.fit(findings.filter(condition), dictionary)
    default_threshold_df = fallback_scanner.scan(
        make_files_df(spark, range(6)), F.col("file")
    )
    assert column(default_threshold_df, "is_secret", "doc_id") == [True] * 6
    max_threshold_df = fallback_scanner.scan(
        make_files_df(spark, range(6)), F.col("file"), threshold=1.0
    )
    assert column(max_threshold_df, "is_secret", "doc_id") == [True] * 6
