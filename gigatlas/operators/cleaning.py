"""Transform raw scraped records into clean postings.

Only duplicate links and postings missing a title or timestamp are dropped. All other issues are
flagged: pay is never imputed, clipped or converted between the hourly and fixed pay types.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigatlas import schemas
from gigatlas.functions import dates
from gigatlas.functions.numbers import nan_to_null
from gigatlas.functions.text import clean_text, word_count
from gigatlas.operators.frames import with_sql_columns
from gigatlas.operators.key_filters import KeyFilter
from gigatlas.operators.lookups import join_lookup
from gigatlas.operators.ranks import top_per_group
from gigatlas.operators.taxonomy import Taxonomy, classify_titles
from gigatlas.settings import RARE_COUNTRY, UNKNOWN_COUNTRY, Settings

# Up to this row count, a full shuffle is faster than pre-filtering for possible duplicates.
MAX_SHUFFLED_ROWS = 1_000_000


def dedupe_postings_with_counts(raw: DataFrame) -> DataFrame:
    """Keep the lowest-``seq`` row per link with a ``copies`` count. Null links form one group."""
    rows = raw.withColumns({name: nan_to_null(name) for name in schemas.PAY_FIELDS})
    first_row = F.min_by(
        F.struct(*(name for name in raw.columns if name != "link")), "seq"
    )
    return (
        rows.groupBy(*link_group_keys())
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select("*", "first.*")
        .select(*raw.columns, "copies")
    )


def link_group_keys() -> list[Column]:
    """Return link grouping keys, hash first because URLs share prefixes and are slow to sort."""
    return [F.expr("xxhash64(link) AS link_hash"), F.expr("link")]


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``published_at`` and a ``usable`` flag for rows with both a title and a timestamp."""
    # The explode stops Spark from inlining the expression and re-parsing in every timestamp filter.
    published_at = F.explode_outer(F.array(dates.parse_timestamp("published_date")))
    parsed = raw.withColumn("published_at", published_at)
    return parsed.withColumn(
        "usable", F.expr("title IS NOT NULL AND published_at IS NOT NULL")
    )


def dedupe_by_link(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Deduplicate by link, keeping the row with the lowest ``seq``. Scans the input more than once.

    For large tables, only the link hashes are shuffled, followed by the candidate duplicate rows.
    If given, ``source`` is the DataFrame that ``rows`` was selected from and supplies the hashes.
    """

    def keep_first(df: DataFrame) -> DataFrame:
        return top_per_group(df, link_group_keys(), ["seq"], 1).drop("rank")

    links = rows if source is None else source
    if links.count() <= MAX_SHUFFLED_ROWS:
        return keep_first(rows)
    link_hash = F.xxhash64("link")
    dup_filter = KeyFilter.of_repeated(links, link_hash)
    return dup_filter.rejected(rows, link_hash).unionByName(
        keep_first(dup_filter.passing(rows, link_hash))
    )


def dedupe_and_parse_postings(raw: DataFrame) -> DataFrame:
    """Parse timestamps and keep the first row per link, even if only a later row is usable.

    Unlike :func:`dedupe_postings_with_counts`, this shuffles only the columns used downstream.
    """
    return dedupe_by_link(parse_timestamps(raw), raw).drop("published_date")


def is_valid_posting() -> Column:
    """Check that a row from :func:`parse_timestamps` has a link, a title and a timestamp."""
    return F.expr("usable AND nvl(link, '') <> ''")


def filter_valid_postings(raw: DataFrame) -> DataFrame:
    """Keep rows that have a link, a title and a timestamp, including duplicates."""
    return parse_timestamps(raw).filter(is_valid_posting())


def calendar_columns(postings: DataFrame) -> DataFrame:
    """Add the UTC date, week, month, weekday and hour of ``published_at``."""
    date_col = "post_date"
    return postings.withColumn(date_col, dates.utc_date("published_at")).withColumns(
        {
            "post_week": dates.week_label(date_col),
            "post_month": dates.month_label(date_col),
            "post_dow": dates.day_name(date_col),
            "post_dow_num": F.weekday(date_col),
            "post_hour": dates.utc_hour("published_at"),
            "is_weekend": dates.is_weekend(date_col),
        }
    )


def _post_date_in_sql(days: Iterable[date]) -> str:
    return " OR ".join(f"post_date = DATE '{day}'" for day in days) or "false"


def reliability_flags(postings: DataFrame, settings: Settings) -> DataFrame:
    """Flag backfill, outage and partial days, whose incomplete counts would distort trends."""
    start = settings.collection_start
    in_window = f"post_date >= DATE '{start}'" if start else "true"
    partial = _post_date_in_sql(settings.partial_days)
    outage = _post_date_in_sql(settings.outage_days)
    return with_sql_columns(
        postings,
        in_collection_window=in_window,
        is_partial_day=partial,
        is_outage_day=outage,
        ts_reliable=f"{in_window} AND NOT ({partial} OR {outage})",
    )


def pay_columns(postings: DataFrame) -> DataFrame:
    """Add each posting's pay type and corresponding amount. A missing type defaults to hourly."""
    amounts = {name: f"nanvl({name}, NULL)" for name in schemas.PAY_FIELDS}
    midpoint = (
        "nanvl(coalesce((hourly_low + hourly_high) / 2, hourly_low, hourly_high), NULL)"
    )
    return with_sql_columns(
        with_sql_columns(postings, is_hourly="coalesce(is_hourly, true)", **amounts),
        pay_type="if(is_hourly, 'hourly', 'fixed')",
        hourly_mid=midpoint,
        hourly_band_width="nanvl(hourly_high - hourly_low, NULL)",
        pay_value=f"if(is_hourly, {midpoint}, budget)",
    )


def _out_of_range_sql(column: str, low: float, high: float) -> str:
    return f"coalesce({column} < {low}D OR {column} > {high}D, false)"


def pay_flags(postings: DataFrame, settings: Settings) -> DataFrame:
    """Flag undisclosed and outlier pay. ``pay_analysable`` checks only the posting's pay type."""
    rate_outlier = _out_of_range_sql("hourly_mid", *settings.hourly_range)
    budget_outlier = _out_of_range_sql("budget", *settings.budget_range)
    return with_sql_columns(
        postings,
        pay_disclosed="pay_value IS NOT NULL",
        pay_analysable=f"pay_value IS NOT NULL AND NOT if(is_hourly, {rate_outlier}, {budget_outlier})",
        hourly_implausible=rate_outlier,
        budget_extreme=budget_outlier,
    )


def normalise_titles(postings: DataFrame) -> DataFrame:
    """Add the cleaned title, its lowercase form and its word count."""
    columns = {
        "title_clean": clean_text("title"),
        "title_lower": clean_text("title", lower=True),
    }
    return postings.withColumns(columns).withColumn(
        "title_word_count", word_count("title_clean")
    )


def normalise_countries(postings: DataFrame) -> DataFrame:
    """Clean the ``country`` text. Null or empty values become unknown and are flagged missing."""
    return with_sql_columns(
        postings.withColumn("country", clean_text("country")),
        country=f"coalesce(if(country = '', NULL, country), '{UNKNOWN_COUNTRY}')",
        country_missing="coalesce(country, '') = ''",
    )


def derive_columns(sightings: DataFrame, settings: Settings) -> DataFrame:
    """Add all row-level derived columns. Spark prunes any that are not used downstream."""
    return (
        sightings.transform(calendar_columns)
        .transform(reliability_flags, settings)
        .transform(pay_columns)
        .transform(pay_flags, settings)
        .transform(normalise_countries)
        .transform(normalise_titles)
    )


def find_rare_countries(counts: DataFrame, min_rows: int) -> DataFrame:
    """Return countries with a total ``count`` below ``min_rows``, too few for stable statistics."""
    totals = counts.groupBy("country").agg(F.sum("count").alias("total"))
    return totals.filter(F.col("total") < min_rows).select("country")


def bucket_countries(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Set ``country_grouped``, collapsing the ``rare`` countries into a single label."""
    return (
        join_lookup(
            postings,
            rare.withColumn("bucket", F.lit(RARE_COUNTRY)),
            ["country"],
            "left",
        )
        .withColumn("country_grouped", F.coalesce("bucket", "country"))
        .drop("bucket")
    )


def bucket_rare_countries(postings: DataFrame, min_rows: int) -> DataFrame:
    """Set ``country_grouped`` based on country counts in ``postings``. Scans the input twice."""
    return bucket_countries(
        postings, find_rare_countries(postings.groupBy("country").count(), min_rows)
    )


def clean_postings(
    sightings: DataFrame, taxonomy: Taxonomy, settings: Settings
) -> DataFrame:
    """Build the clean postings table from the output of :func:`dedupe_and_parse_postings`.

    Scans the input twice; the first pass only counts countries.
    """
    usable_rows = sightings.filter("usable")
    # Aggregate before normalising so this extra pass only cleans the distinct raw values.
    country_counts = normalise_countries(usable_rows.groupBy("country").count())
    return (
        derive_columns(usable_rows, settings)
        .transform(classify_titles, taxonomy)
        .transform(
            bucket_countries,
            find_rare_countries(country_counts, settings.min_country_rows),
        )
        .selectExpr(*schemas.CLEAN)
    )
