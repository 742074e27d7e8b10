import html
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gigatlas.functions import text
from tests.support import column, make_df

# Synthetic, deliberately malformed titles mapped to their expected cleaned values.
CLEANING_CASES = {
    "Plain title": "Plain title",
    "Q&amp;amp;A": "Q&A",
    "Q&amp;amp;amp;A": "Q&amp;A",
    "caf&eacute; &#233; &#xE9; &NotEqual;": "café é é ≠",
    "proﬁle ｗｉｄｅ 𝐛𝐨𝐥𝐝": "profile wide bold",
    "cafe\u0301": "café",
    "hot🔥🔥job ✍\ufe0f ⭐": "hot job",
    " a\tb\n\x1fc\u00a0\u2028d  e ": "a b c d e",
    "🚀": "",
    "": "",
    "&#" + "0" * 5000 + "65;": "A",
    "&#" + "7" * 5000 + ";": "\ufffd",
    None: None,
}


def evaluate_expression(spark, texts, expression):
    df = make_df(spark, enumerate(texts), "seq int, text string")
    return column(df.withColumn("result", expression), "result")


def test_clean_text_examples(spark):
    assert evaluate_expression(spark, CLEANING_CASES, text.clean_text("text")) == list(
        CLEANING_CASES.values()
    )


def clean_one_by_one(title):
    normalised = unicodedata.normalize("NFKC", html.unescape(html.unescape(title)))
    emoji_ranges = [
        (0x1F300, 0x1FAFF),
        (0x2600, 0x27BF),
        (0x2B00, 0x2BFF),
        (0xFE0F, 0xFE0F),
    ]
    chars = [
        " " if any(lo <= ord(c) <= hi for lo, hi in emoji_ranges) else c
        for c in normalised
    ]
    return re.sub(r"\s+", " ", "".join(chars)).strip()


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("&#x;amp19 \tIİΣé⭐"), min_size=100, max_size=100))
def test_ascii_fast_path_matches_reference_implementation(spark, titles):
    expression = F.array(text.clean_text("text"), text.clean_text("text", lower=True))
    expected = [[cleaned, cleaned.lower()] for cleaned in map(clean_one_by_one, titles)]
    assert evaluate_expression(spark, titles, expression) == expected


def test_invalid_utf8_does_not_fail(spark):
    invalid_utf8 = F.unhex("text").cast("string")
    assert evaluate_expression(spark, ["41FF42"], text.clean_text(invalid_utf8)) == [
        "A\ufffdB"
    ]


def test_word_count(spark):
    assert evaluate_expression(
        spark, ["", "é", "one twö three"], text.word_count("text")
    ) == [0, 1, 3]


def test_keyword_tokens(spark):
    titles = ["c++ c# ui node.js needed. c++", "résumé 3dmax", ""]
    expected = [["c++", "node.js", "needed."], ["sum", "dmax"], []]
    assert evaluate_expression(spark, titles, text.keyword_tokens("text")) == expected


@pytest.mark.parametrize(
    ("title", "terms"),
    [
        ("need node.js for a café", ["node", "js", "café", "node js", "js café"]),
        ("go go", ["go", "go", "go go"]),
        ("the c++", []),
    ],
)
def test_bigrams_are_built_after_stop_word_removal(spark, title, terms):
    expression = text.unigrams_and_bigrams(text.search_tokens("text", ["need", "it's"]))
    assert evaluate_expression(spark, [title], expression) == [terms]
