"""Detect leaked credentials, filtering false positives with a random forest, entirely in the JVM.

A high-recall regex matches anything that might be a secret. Most matches are false positives:
checksums, order numbers, identifiers and placeholders. A random forest is trained on manually
labelled findings to identify real secrets from their length, character transitions, dictionary
coverage, path and neighbouring words (Saha, Denning, Srikumar and Kasera 2020).
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigatlas.llm.corpus import dedupe_by_id, sanitised_text
from gigatlas.operators.lookups import join_lookup, prepare_join_keys
from gigatlas.sources.scratch import materialise

CANDIDATE_PATTERN = r"""(?x) (?<![A-Za-z0-9]) (?:
    (?<=["']) (?<=[=:][\ \t]{0,256}["']) [^\s"']{6,}+  # a quoted value
  | (?<=:) [^\s"'/:@]{4,}+ (?=@)                    # the password in a URL
  | (?<=[=:]|[=:\ \t][\ \t]) (?=\S)                 # a bare value
    (?<=[=:][\ \t]{0,256}) [^\s"'=/] [^\s"',;&]{5,}+
  | (?<![_+/-]) (?=[\w+/-]{16})                     # a long run with digits or inner capitals
    (?=[\w+/-]*?(?:[0-9]|[a-z][A-Z])) [\w+/-]++ (?:\.[\w+/-]{16,}+){0,4} ={0,2}
)"""
_CONTEXT_CHARS = 60
_MIN_CANDIDATE_LENGTH = 4
_NEIGHBOURS = 3
# Matches each word in an identifier such as parseHTTPReply or max_retry_count.
_WORD_PART_PATTERN = r"\p{Lu}?\p{Ll}++|\p{Lu}+(?!\p{Ll})"

# Context keywords that indicate a credential or a likely false positive.
_CREDENTIAL_WORDS = (
    "access",
    "api",
    "apikey",
    "auth",
    "authorization",
    "bearer",
    "credential",
    "credentials",
    "key",
    "login",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "private",
    "pwd",
    "secret",
    "token",
)
_HARMLESS_WORDS = (
    "build",
    "card",
    "checksum",
    "commit",
    "digest",
    "dummy",
    "etag",
    "example",
    "hash",
    "id",
    "invoice",
    "md",
    "order",
    "placeholder",
    "revision",
    "sample",
    "sha",
    "uuid",
    "version",
)
# Path categories: config files (often real secrets), samples (often fake ones) and generated files.
_PATH_KINDS = {
    "path_is_settings": r"conf|credential|deploy|\.env|secret|setting",
    "path_is_sample": r"docs?/|example|fixture|mock|readme|sample|test",
    "path_is_generated": r"\.lock|\.log|\.min\.|\.sum|node_modules|vendor",
}


def build_dictionary(docs: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` found outside candidates in at least two distinct texts.

    This prevents a secret from adding itself to the dictionary, however often its document is
    duplicated, and adding documents never removes a word. Words have 3 to 40 letters and no digits.
    """
    stripped_text = F.lower(F.regexp_replace("text", CANDIDATE_PATTERN, " "))
    words = F.array_distinct(F.split(stripped_text, r"[^\p{L}\p{N}]+"))
    shared_words = (
        docs.select(sanitised_text())
        .withColumn("text_hash", F.hash("text"))
        .select("text_hash", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.expr("min(text_hash) < max(text_hash) AS is_shared"))
        .filter(F.when(F.col("is_shared"), F.col("word")).rlike(r"^\p{L}{3,40}$"))
    )
    return materialise(shared_words.select("word"), "dictionary")


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Extract each ``candidate`` with its ``path`` and the context ``before`` and ``after`` it.

    The context includes other candidates, since a long name before a value is itself a candidate.
    ``start`` and ``end`` are zero-based character offsets, with ``end`` exclusive. A null text or
    path is treated as empty. Null and duplicate ids are handled as in
    :func:`~gigatlas.llm.corpus.dedupe_by_id`.
    """
    texts = docs.select("doc_id", path.alias("path"), sanitised_text())
    matches_sql = f"""
        transform(candidates, (candidate, n) -> struct(
            candidate AS candidate,
            length(gaps[n]) + length(candidate) AS advance,
            right(gaps[n], {_CONTEXT_CHARS}) AS before,
            left(gaps[n + 1], {_CONTEXT_CHARS}) AS after))
    """
    doc_window = Window.partitionBy("doc_id").orderBy("n")
    frame_rows = _CONTEXT_CHARS // _MIN_CANDIDATE_LENGTH
    end = F.sum("found.advance").over(doc_window)
    preceding = F.collect_list(
        F.expr(f"found.before || right(found.candidate, {_CONTEXT_CHARS})")
    )
    following = F.collect_list(
        F.expr(f"left(found.candidate, {_CONTEXT_CHARS}) || found.after")
    )
    before = F.concat_ws(
        "", preceding.over(doc_window.rowsBetween(-frame_rows, -1)), "found.before"
    )
    after = F.concat_ws(
        "", "found.after", following.over(doc_window.rowsBetween(1, frame_rows))
    )
    return (
        dedupe_by_id(texts)
        .filter(F.col("text").rlike(CANDIDATE_PATTERN))
        .withColumn(
            "candidates", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn("gaps", F.split("text", CANDIDATE_PATTERN))
        .select(
            "doc_id",
            sanitised_text("path"),
            F.posexplode(F.expr(matches_sql)).alias("n", "found"),
        )
        .withColumns({"end": end, "before": before, "after": after})
        .selectExpr(
            *("doc_id", "path", "end - length(found.candidate) AS start", "end"),
            "found.candidate",
            f"right(before, {_CONTEXT_CHARS}) AS before",
            f"left(after, {_CONTEXT_CHARS}) AS after",
        )
    )


def _word_parts(column: str) -> Column:
    parts = F.regexp_extract_all(column, F.lit(_WORD_PART_PATTERN), 0)
    return F.transform(parts, lambda part: F.lower(part))


def _feature_columns() -> dict[str, Column]:
    length = F.greatest(F.length("candidate"), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / length

    def has_any(words: Column, keywords: tuple[str, ...]) -> Column:
        return F.arrays_overlap(words, F.lit(list(keywords)))

    words_before = F.reverse(_word_parts("before"))
    words_after = _word_parts("after")
    context = {
        "name": F.slice(words_before, 1, 1),
        "before": F.slice(words_before, 1, _NEIGHBOURS),
        "after": F.slice(words_after, 1, _NEIGHBOURS),
    }
    return {
        "length": length,
        "digits": match_rate(r"\p{N}"),
        "capitals": match_rate(r"\p{Lu}"),
        "symbols": match_rate(r"[^\p{L}\p{N}]"),
        "hex_digits": match_rate(r"\p{XDigit}"),
        "case_transitions": match_rate(r"\p{Ll}(?=\p{Lu})|\p{Lu}(?=\p{Ll})"),
        "digit_transitions": match_rate(r"\p{L}(?=\p{N})|\p{N}(?=\p{L})"),
        "symbol_transitions": match_rate(r"[\p{L}\p{N}](?=[^\p{L}\p{N}])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": F.zeroifnull("covered") / length,
        **{
            name: F.lower("path").rlike(pattern)
            for name, pattern in _PATH_KINDS.items()
        },
        "is_assigned": F.col("before").rlike(r"""[=:][ \t]*["']?\z"""),
        "is_quoted": F.col("before").rlike(r"""["']\z"""),
        "is_before_host": F.col("after").startswith("@"),
        **{
            f"credential_{pos}": has_any(words, _CREDENTIAL_WORDS)
            for pos, words in context.items()
        },
        **{
            f"harmless_{pos}": has_any(words, _HARMLESS_WORDS)
            for pos, words in context.items()
        },
    }


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a ``features`` struct column to materialised findings.

    Dictionary coverage is the fraction of a candidate's characters that belong to dictionary words.
    """
    parts = findings.select("candidate").distinct()
    parts = parts.select(
        F.xxhash64("candidate").alias("key"), F.explode(_word_parts("candidate"))
    )
    known_words = dictionary.select(F.lower("word").alias("col")).filter(
        "length(col) >= 3"
    )
    matched = known_words.join(
        prepare_join_keys(parts.select("col")), "col", "left_semi"
    ).distinct()
    coverage = (
        join_lookup(parts, matched, ["col"], spread_by="key")
        .groupBy("key")
        .agg(F.sum(F.length("col")).alias("covered"))
    )
    keyed_findings = findings.withColumns(
        {"key": F.xxhash64("candidate"), "lot": F.xxhash64("*")}
    )
    features = (
        column.cast("double").alias(name) for name, column in _feature_columns().items()
    )
    return join_lookup(
        keyed_findings, coverage, ["key"], "left", spread_by="lot"
    ).select(*findings.columns, F.struct(*features).alias("features"))


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.expr("array(features.*)")))


@dataclass(frozen=True)
class SecretScanner:
    """Classifies findings using a dictionary and a random forest.

    ``forest`` is None if the training sample did not contain both classes.
    """

    dictionary: DataFrame
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: DataFrame,
        max_findings: int = 20_000,
        n_trees: int = 40,
        max_depth: int = 10,
        seed: int = 42,
    ) -> "SecretScanner":
        """Train on :func:`find_candidates` rows labelled with a boolean ``is_secret`` column.

        At most ``max_findings`` distinct labelled findings are used. Unless the sample contains
        both classes, the scanner flags every candidate as a secret.
        """
        text_columns = [
            sanitised_text(name) for name in ("path", "candidate", "before", "after")
        ]
        labelled = findings.select(
            *text_columns, F.col("is_secret").cast("double").alias("label")
        )
        randomised = (
            labelled.dropna()
            .distinct()
            .orderBy(F.xxhash64(F.lit(seed), *labelled.columns))
        )
        sample = materialise(randomised.limit(max_findings), "labelled-findings")
        if sample.select("label").distinct().count() < 2:
            return cls(dictionary, None)

        # Training depends on row order, so sort the bounded sample for reproducibility.
        examples = with_features(sample, dictionary).select("label", "features")
        ordered = materialise(
            examples.orderBy(*examples.columns).limit(max_findings), "examples"
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        return cls(dictionary, classifier.fit(_vectorise_features(ordered).coalesce(1)))

    def scan(self, docs: DataFrame, path: Column, threshold: float = 0.5) -> DataFrame:
        """Return all :func:`find_candidates` rows with predicted ``probability`` and ``is_secret``.

        The threshold is inclusive. Empty input returns no rows.
        """
        findings = materialise(find_candidates(docs, path), "findings")
        if self.forest is None:
            scored = findings.withColumn("probability", F.lit(1.0))
        else:
            predictions = self.forest.transform(
                _vectorise_features(with_features(findings, self.dictionary))
            )
            probability = vector_to_array(F.col("probability"))[1].alias("probability")
            scored = predictions.select(*findings.columns, probability)
        return scored.withColumn("is_secret", F.col("probability") >= threshold)


def redact_findings(findings: DataFrame) -> DataFrame:
    """Mask candidates and drop their context so scan results can be shared; locations are kept."""
    masked = F.concat(F.left("candidate", F.lit(2)), F.lit("***")).alias("preview")
    return findings.select(
        "doc_id", "path", "start", "end", masked, "probability", "is_secret"
    )
