"""Declared schemas of the input tables, the clean table and the published jobs table."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

POSTING_FIELDS: Schema = {
    "title": "string",
    "link": "string",
    "published_date": "string",
    "is_hourly": "boolean",
    "hourly_low": "double",
    "hourly_high": "double",
    "budget": "double",
    "country": "string",
}
PAY_FIELDS = ("hourly_low", "hourly_high", "budget")

INPUT_TABLES: dict[str, Schema] = {
    "postings": {"seq": "bigint", **POSTING_FIELDS},
    "rescrapes": {"seq": "bigint", "batch_no": "int", **POSTING_FIELDS},
    "scrape_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "category_rules": {
        "rule_no": "bigint",
        "tier": "string",
        "category": "string",
        "phrases": "array<string>",
    },
    "category_anchors": {"category": "string", "anchors": "array<string>"},
    "category_segments": {"segment": "string", "categories": "array<string>"},
    "stop_words": {"word": "string"},
    "country_codes": {"country": "string", "iso3": "string"},
    "search_requests": {
        "request_id": "bigint",
        "query_text": "string",
        "top_k": "int",
        "category": "string",
        "min_rate": "double",
        "hybrid": "boolean",
    },
    "viewed_postings": {"view_id": "bigint", "link": "string"},
}

CLEAN: Schema = {
    "seq": "bigint",
    "title": "string",
    "title_clean": "string",
    "title_lower": "string",
    "title_word_count": "int",
    "link": "string",
    "published_at": "timestamp",
    "post_date": "date",
    "post_week": "string",
    "post_month": "string",
    "post_dow": "string",
    "post_dow_num": "int",
    "post_hour": "int",
    "is_weekend": "boolean",
    "in_collection_window": "boolean",
    "is_partial_day": "boolean",
    "is_outage_day": "boolean",
    "ts_reliable": "boolean",
    "country": "string",
    "country_grouped": "string",
    "is_hourly": "boolean",
    "pay_type": "string",
    "hourly_low": "double",
    "hourly_high": "double",
    "hourly_mid": "double",
    "hourly_band_width": "double",
    "budget": "double",
    "pay_value": "double",
    "pay_disclosed": "boolean",
    "pay_analysable": "boolean",
    "hourly_implausible": "boolean",
    "budget_extreme": "boolean",
    "category": "string",
    "category_tier": "string",
}

# Clean table columns that follow job_id in the jobs table, and the subset that is nullable.
JOBS_VIEW_COLUMNS = (
    "title",
    "link",
    "published_at",
    "post_date",
    "post_week",
    "post_month",
    "post_dow",
    "post_hour",
    "is_weekend",
    "ts_reliable",
    "pay_disclosed",
    "pay_analysable",
    "country",
    "country_grouped",
    "is_hourly",
    "pay_type",
    "hourly_low",
    "hourly_high",
    "hourly_mid",
    "budget",
    "category",
    "category_tier",
)
JOBS_OPTIONAL_COLUMNS = ("link", "hourly_low", "hourly_high", "hourly_mid", "budget")


class SchemaError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select and cast the declared columns, raising ``SchemaError`` if any are missing."""
    missing_columns = sorted(set(schema) - set(df.columns))
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
