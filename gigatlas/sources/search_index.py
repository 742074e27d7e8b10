"""The persisted search index: a vocabulary, a TF-IDF vector per posting, and posting lists."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import posting_lists
from gigatlas.operators.lookups import resolve_stop_words
from gigatlas.operators.skipping import lookup_write_options
from gigatlas.operators.tfidf import Vocabulary, select_vocabulary_terms, with_terms
from gigatlas.sources import editions, folders
from gigatlas.sources.exports import export_parquet

SEARCH_INDEX = "search_index"
FIRST_PART = "postings"


def _store_terms(
    titles: DataFrame, stop_words: DataFrame, path: str, max_terms: int
) -> DataFrame:
    """Write the stop words, which queries must also drop, and then the titles' vocabulary."""
    export_parquet(stop_words, f"{path}/stop_words")
    return export_parquet(
        select_vocabulary_terms(titles, max_terms), f"{path}/vocabulary"
    )


def store_vocabulary(
    postings: DataFrame, stop_words: DataFrame, path: str, max_terms: int
) -> Vocabulary:
    """Fit and write the vocabulary of the postings' titles without building an index."""
    resolved_stop_words = resolve_stop_words(stop_words)
    titles = with_terms(postings, resolved_stop_words)
    return Vocabulary(
        _store_terms(titles, stop_words, path, max_terms), resolved_stop_words
    )


def has_vocabulary(spark: SparkSession, path: str) -> bool:
    return folders.is_complete(spark, f"{path}/vocabulary")


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a stored vocabulary for vectorising new text."""
    resolved_stop_words = resolve_stop_words(spark.read.parquet(f"{path}/stop_words"))
    return Vocabulary(spark.read.parquet(f"{path}/vocabulary"), resolved_stop_words)


def _store_part(
    raw_vectors: DataFrame, vocabulary: Vocabulary, edition_dir: str, part: str
) -> tuple[DataFrame, DataFrame]:
    """Write a part's vectors and then its posting lists, which mark the part as complete."""
    part_dir = f"{edition_dir}/parts/{part}"
    sorted_vectors = posting_lists.by_vector(
        raw_vectors.withColumn("part", F.lit(part))
    )
    options = lookup_write_options(posting_lists.SHORT_HASH)
    stored_vectors = export_parquet(
        sorted_vectors, f"{part_dir}/documents", options=options
    )
    documents = vocabulary.reweigh(stored_vectors)
    inverted_index = posting_lists.invert(documents, vocabulary)
    inverted_index = export_parquet(
        inverted_index, f"{part_dir}/lists", options=posting_lists.WRITE_OPTIONS
    )
    return documents, posting_lists.as_lists(inverted_index)


def fit_vectors(
    postings: DataFrame,
    stop_words: DataFrame,
    path: str,
    max_terms: int,
    raw: bool = False,
) -> tuple[Vocabulary, DataFrame]:
    """Fit and write a vocabulary for ``title_lower``, and return it with the vectorised postings.

    Titles are scanned twice to avoid extra storage; the other columns are computed only once.
    """
    resolved_stop_words = resolve_stop_words(stop_words)
    titles = with_terms(postings, resolved_stop_words)
    vocabulary = Vocabulary(
        _store_terms(titles, stop_words, path, max_terms), resolved_stop_words
    )
    return vocabulary, vocabulary.weigh(titles, raw)


@dataclass(frozen=True)
class SearchIndex:
    """One version of an index (see :mod:`~gigatlas.sources.editions`), with any appended parts.

    ``documents`` holds each posting's vector, its other indexed columns and its ``part``.
    ``lists`` holds the corresponding :mod:`~gigatlas.operators.posting_lists`.
    """

    edition: str
    vocabulary: Vocabulary
    documents: DataFrame
    lists: DataFrame

    @classmethod
    def build(
        cls,
        postings: DataFrame,
        stop_words: DataFrame,
        path: str,
        max_terms: int,
        part: str = FIRST_PART,
    ) -> "SearchIndex":
        """Index ``title_lower``. The previous index stays in use until the new one is complete.

        The postings' other columns are stored alongside their vectors, so that searches can filter
        on and return them without reading the clean table.
        """
        with editions.replacing(postings.sparkSession, path) as edition_dir:
            vocabulary, vectors = fit_vectors(
                postings, stop_words, edition_dir, max_terms, raw=True
            )
            return cls(
                edition_dir,
                vocabulary,
                *_store_part(vectors, vocabulary, edition_dir, part),
            )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return editions.get_current_edition(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load a stored index for searching without refitting it."""
        edition_dir = editions.get_current_edition(spark, path)
        if edition_dir is None:
            raise FileNotFoundError(f"no complete search index at {path}")
        return cls._of_parts(spark, edition_dir, load_vocabulary(spark, edition_dir))

    @classmethod
    def _of_parts(
        cls, spark: SparkSession, edition_dir: str, vocabulary: Vocabulary
    ) -> "SearchIndex":
        part_dirs = (
            f"{edition_dir}/parts/{part}"
            for part in folders.children(spark, f"{edition_dir}/parts")
        )
        complete_dirs = [
            path for path in part_dirs if folders.is_complete(spark, f"{path}/lists")
        ]
        documents = spark.read.parquet(*(f"{path}/documents" for path in complete_dirs))
        inverted_index = spark.read.parquet(
            *(f"{path}/lists" for path in complete_dirs)
        )
        if (posting_lists.SHORT_HASH, "int") not in documents.dtypes:
            raise ValueError(
                f"the index at {edition_dir} has an earlier layout; build it again"
            )
        return cls(
            edition_dir,
            vocabulary,
            vocabulary.reweigh(documents),
            posting_lists.as_lists(inverted_index),
        )

    def has_part(self, part: str) -> bool:
        return folders.is_complete(
            self.lists.sparkSession, f"{self.edition}/parts/{part}/lists"
        )

    def reopened(self) -> "SearchIndex":
        """Reload this edition to include any newly added parts."""
        return self._of_parts(self.lists.sparkSession, self.edition, self.vocabulary)

    def extended(self, postings: DataFrame, part: str) -> "SearchIndex":
        """Append postings using the stored vocabulary, unless the part already exists."""
        if not self.has_part(part):
            vectors = self.vocabulary.vectorise(postings, raw=True)
            _store_part(vectors, self.vocabulary, self.edition, part)
        return self.reopened()

    def refilled(self, postings: DataFrame, path: str) -> "SearchIndex":
        """Rebuild the index at ``path`` from ``postings``, reusing this index's vocabulary."""
        spark = postings.sparkSession
        with editions.replacing(spark, path) as edition_dir:
            for table in ("stop_words", "vocabulary"):
                export_parquet(
                    spark.read.parquet(f"{self.edition}/{table}"),
                    f"{edition_dir}/{table}",
                )
            vectors = self.vocabulary.vectorise(postings, raw=True)
            _store_part(vectors, self.vocabulary, edition_dir, FIRST_PART)
        return self.load(spark, path)

    def holds(self, columns: Iterable[str]) -> bool:
        return set(columns) <= set(self.documents.columns)

    def term_weights(self) -> DataFrame:
        """Explode the vectors into one row per posting and term."""
        entries = self.documents.selectExpr(
            "part",
            "seq",
            "inline(arrays_zip(term_ids, term_counts, weights)) AS (term_id, term_count, weight)",
        )
        capped_terms = F.broadcast(self.vocabulary.terms.select("term_id", "term"))
        return entries.join(capped_terms, "term_id").select(
            "part", "seq", "term", "term_count", "weight"
        )
