"""Cleaning and tokenisation of scraped text."""

import html
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Emoji, dingbats, arrows, stars and the emoji variation selector.
_PICTOGRAPHS = re.compile("[\U0001f300-\U0001faff\u2600-\u27bf\u2b00-\u2bff\ufe0f]")
# Cap at eight digits: that already exceeds the Unicode range, and int() rejects thousands of them.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Text that doesn't match is plain ASCII and already clean.
_NEEDS_CLEANING = r"[^ -~]|&|^ | $|  "

# Pay keywords keep the punctuation of names such as c++ and node.js; search tokens do not.
KEYWORD_PATTERN = r"[a-z][a-z0-9+#.]{2,}"
SEARCH_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Built-in search stop words, applied in addition to the caller's.
SEARCH_STOP_WORDS = ("the", "and", "for", "with", "you", "our")
# Lookup table mapping ASCII bytes outside SEARCH_TOKEN_PATTERN to spaces; others are unchanged.
_NON_WORD_TO_SPACE = np.frombuffer(
    re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256))), np.uint8
)


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _clean(text: str) -> str:
    normalised = unicodedata.normalize("NFKC", _decode_entities(_decode_entities(text)))
    return " ".join(_PICTOGRAPHS.sub(" ", normalised).split())


def _clean_where_needed(
    texts: pa.Array, defaults: pa.Array, clean_fn: Callable[[str], str]
) -> pa.Array:
    """Apply ``clean_fn`` once per distinct text that needs cleaning; use ``defaults`` elsewhere."""
    is_dirty = pc.match_substring_regex(texts, _NEEDS_CLEANING).fill_null(False)
    dirty = texts.filter(is_dirty).dictionary_encode()
    cleaned = pa.array(
        [clean_fn(text) for text in dirty.dictionary.to_pylist()], texts.type
    )
    return pc.replace_with_mask(defaults, is_dirty, cleaned.take(dirty.indices))


def _clean_text(texts: pa.Array) -> pa.Array:
    return _clean_where_needed(texts, texts, _clean)


def _clean_lower_text(texts: pa.Array) -> pa.Array:
    return _clean_where_needed(
        texts, pc.ascii_lower(texts), lambda text: _clean(text).lower()
    )


def clean_text(text: Column | str, lower: bool = False) -> Column:
    """Decode HTML entities twice, apply NFKC, drop pictographs and collapse whitespace.

    Uses an Arrow UDF because Spark has no built-in for entities or NFKC, and its ``lower`` depends
    on the JVM locale. Already clean ASCII text skips conversion to Python objects.
    """
    # Create the UDF on each call, since a UDF stays bound to the session that first used it.
    clean_udf = F.arrow_udf(_clean_lower_text if lower else _clean_text, StringType())
    return clean_udf(F.make_valid_utf8(text))


def word_count(text_col: str) -> Column:
    """Count the words in a text column. Words must be separated by single spaces."""
    n_spaces = f"octet_length({text_col}) - octet_length(replace({text_col}, ' '))"
    return F.expr(f"if({text_col} = '', 0, {n_spaces} + 1)")


def keyword_tokens(lower: Column | str) -> Column:
    """Extract distinct tokens of three or more characters for pay analysis."""
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(KEYWORD_PATTERN), 0))


def _to_list_array(
    values: pa.Array, row_indices: np.ndarray, template: pa.Array
) -> pa.Array:
    """Group values into lists by ascending ``row_indices``, using the null mask of ``template``."""
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(template) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values, mask=template.is_null())


def _split_words(texts: pa.Array, stop_words: pa.Array) -> pa.Array:
    *layout_buffers, data = texts.buffers()
    spaced_data = pa.py_buffer(_NON_WORD_TO_SPACE[np.frombuffer(data or b"", np.uint8)])
    spaced_texts = pa.Array.from_buffers(
        texts.type, len(texts), [*layout_buffers, spaced_data], offset=texts.offset
    )
    word_lists = pc.ascii_split_whitespace(spaced_texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    keep_mask = pc.and_not(
        pc.greater(pc.binary_length(words), 1), pc.is_in(words, stop_words)
    )
    return _to_list_array(
        words.filter(keep_mask), row_indices.filter(keep_mask).to_numpy(), texts
    )


def _append_bigrams(lists: pa.Array) -> pa.Array:
    words = lists.flatten()
    row_indices = pc.list_parent_indices(lists).to_numpy()
    is_same_row = row_indices[:-1] == row_indices[1:]
    bigrams = pc.binary_join_element_wise(
        words[:-1], words[1:], pa.scalar(" ", words.type)
    )
    row_indices = np.concatenate([row_indices, row_indices[1:][is_same_row]])
    order = np.argsort(row_indices, kind="stable")
    terms = pa.concat_arrays([words, bigrams.filter(is_same_row)])
    return _to_list_array(terms.take(order), row_indices[order], lists)


def search_tokens(lower: Column | str, stop_words: Iterable[str]) -> Column:
    """Tokenise text for search, removing stop words and preserving order and duplicates.

    Only non-ASCII text needs the regex. ASCII text uses a vectorised byte-level split.
    """
    all_stop_words = pa.array(sorted({*stop_words, *SEARCH_STOP_WORDS}))

    @F.arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        return _split_words(texts, all_stop_words)

    text = F.col(lower) if isinstance(lower, str) else lower
    tokens = F.array_join(
        F.regexp_extract_all(text, F.lit(SEARCH_TOKEN_PATTERN), 0), " "
    )
    return split_words(
        F.when(F.length(text) == F.octet_length(text), text).otherwise(tokens)
    )


def unigrams_and_bigrams(words: Column | str) -> Column:
    """Return the input words followed by their space-joined bigrams."""
    return F.arrow_udf(_append_bigrams, "array<string>")(words)
