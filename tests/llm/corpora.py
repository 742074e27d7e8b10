"""Small synthetic corpora for tests."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "chunk",
    "copy",
    "count",
    "epoch",
    "fingerprint",
    "group",
    "hash",
    "ids",
    "keep_id",
    "key",
    "n_tokens",
    "node",
    "offset",
    "path",
    "position",
    "rank",
    "row",
    "score",
    "words",
    "_salt",
)
EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        *(
            f"`{name}` string"
            for name in ("text", "lang", "source", *CONFLICTING_COLUMNS)
        ),
    ]
)

# Tokenizer edge cases: whitespace variants, suffixes, special tokens and multi-byte characters.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0",
    *map(chr, (0x301, 0x180E, 0x2003, 0x2028, 0x2581, 0x3000)),
    *"'.,!<|>_-01aeslrtTéàß中😀",
    *(
        "  ",
        "'s",
        "'ll",
        "'re",
        " the",
        "ing",
        "tion",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<0x0A>",
    ),
]
edge_case_text_strategy = (
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    | st.text()
)


def generate_text(seed: int, n_words: int, vocabulary: int = 3_000) -> str:
    """Generate text made of random three-syllable words."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    word_codes = np.random.default_rng(seed).integers(vocabulary, size=n_words) * 7_919
    return " ".join(
        "".join(syllables[n // 45**i % 45] for i in range(3)) for n in word_codes
    )


LONG_TEXT = generate_text(0, 120_000)
_EDGE_CASE_DOCS = [
    (1, None, None, None),
    (2, "", "en", "src1"),
    (3, " \n\t ", "en", None),
    (4, "one", None, "src1"),
    (5, "Twice  the\nsame, café 😀", "fr", "src2"),
    (5, "Twice  the\nsame, café 😀", "fr", "src2"),
    (6, "b: the second text under one id", "en", "src3"),
    (6, "a: the first text under one id", "en", "src3"),
    (7, "Twice the same, café 😀", "fr", "src5"),
    (None, "a text without an id", "en", "src1"),
    (8, LONG_TEXT, "en", "src0"),
    (9, LONG_TEXT + " and an ending", "en", "src0"),
]
EDGE_CASE_ROWS = [(*row, *CONFLICTING_COLUMNS) for row in _EDGE_CASE_DOCS]
# The canonical text for each document id.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, *_ in _EDGE_CASE_DOCS if doc_id is not None
}


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def run_duckdb_query(query: str, data_dir: str, table: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(query).to_arrow_table()


def assert_rows_preserved(result_df, input_df, expected_ids) -> None:
    """Assert the result has exactly one row per expected id, with canonical text and all columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = sorted(result_df.collect(), key=lambda row: row["doc_id"])
    assert [row["doc_id"] for row in rows] == expected_ids
    assert all((row["text"] or "") == EDGE_CASE_TEXTS[row["doc_id"]] for row in rows)
    assert all(row[4:] == CONFLICTING_COLUMNS for row in rows)
