"""Multi-pattern matching of literal phrases.

Chained ``contains`` or ``rlike`` predicates scan each text once per phrase, and with a few hundred
phrases the generated code exceeds JVM compilation limits. An Aho-Corasick automaton scans each text
once regardless of the number of phrases, so these expressions run one inside an Arrow UDF.
"""

from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StringType


def _build_matcher(entries: pa.Table) -> Callable[[str | None], list[int]]:
    """Build a matcher that returns, for each match in a text, its phrase's first entry index."""
    if entries.num_rows == 0:
        return lambda text: []
    automaton = ahocorasick.Automaton()
    for index, phrase in enumerate(entries["phrase"].to_pylist()):
        if phrase not in automaton:
            automaton.add_word(phrase, index)
    automaton.make_automaton()
    return lambda text: [index for _, index in automaton.iter(text or "")]


def first_match(text: Column | str, entries: pa.Table) -> Column:
    """Return the other fields of the first entry whose ``phrase`` occurs in the text, or null."""
    matcher = _build_matcher(entries)
    labels = entries.drop_columns("phrase")
    label_type = pa.struct(labels.schema)
    label_structs = pa.array(labels.to_pylist(), label_type)

    @F.arrow_udf(from_arrow_type(label_type))
    def match_first_phrase(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        matches = map(matcher, encoded.dictionary.to_numpy(zero_copy_only=False))
        first_indices = pa.array(
            [min(indices) if indices else None for indices in matches], pa.int32()
        )
        return label_structs.take(first_indices.take(encoded.indices))

    return match_first_phrase(text)


def all_matches(text: Column | str, entries: pa.Table) -> Column:
    """Return the distinct phrases from ``entries`` that occur in the text."""
    matcher = _build_matcher(entries)
    phrases = entries["phrase"].to_pylist()

    @F.arrow_udf(ArrayType(StringType()))
    def match_all_phrases(texts: pa.Array) -> pa.Array:
        matches = map(matcher, texts.to_numpy(zero_copy_only=False))
        return pa.array(
            [[phrases[i] for i in indices] for indices in matches],
            pa.list_(pa.string()),
        )

    return F.array_distinct(match_all_phrases(text))
