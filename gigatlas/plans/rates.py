"""Pay analysis by title keyword and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.operators import categories, keyword_model, keywords, pay, sketches
from gigatlas.plans import inputs
from gigatlas.settings import PAY_TYPES, SPRING_2024, Settings
from gigatlas.sources.tables import read_table


def keyword_pay_stats(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compare typical pay for each frequent keyword with the median for the same pay type."""
    postings = inputs.load_postings(spark, data_dir, settings)
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.keyword_pay_stats(postings, stop_words, settings.min_keyword_rows)


def _keyword_tests(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return keywords.keyword_pay_tests(
        inputs.load_postings(spark, data_dir, settings),
        read_table(spark, data_dir, "stop_words"),
        settings.min_keyword_rows,
        settings.fdr_alpha,
    )


def keyword_pay_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SPRING_2024,
    out_dir: str | None = None,
) -> DataFrame:
    """Test each frequent keyword for a pay difference and export one table per pay type."""
    tests = _keyword_tests(spark, data_dir, settings)
    return inputs.export_csv_tables_by(
        tests, out_dir, "keyword_pay_tests", "pay_type", PAY_TYPES, F.desc("median_pay")
    )


def keyword_premiums(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return the highest- and lowest-paid keywords with a significant difference, per pay type."""
    return keywords.keyword_premiums(_keyword_tests(spark, data_dir, settings))


def keyword_pay_model(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Estimate all keyword pay premiums jointly, with one ridge regression per pay type."""
    postings = inputs.load_postings(spark, data_dir, settings)
    stop_words = read_table(spark, data_dir, "stop_words")
    return keyword_model.keyword_pay_model(
        postings, stop_words, settings.min_keyword_rows
    )


def category_pay(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return each category's volume, classification confidence and median pay per pay type."""
    return categories.category_pay(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def best_paying_roles(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Rank categories by median hourly rate."""
    postings = inputs.load_classified_postings(spark, data_dir, settings)
    return categories.best_paying_roles(postings, settings.min_category_rows)


def pay_by_category_country(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Return volume and mean pay per category for the top six client countries."""
    return categories.pay_by_category_country(
        inputs.load_classified_postings(spark, data_dir, settings)
    )


def pay_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute 50-bin histograms of hourly rates and log-scaled fixed budgets."""
    return pay.pay_histogram(inputs.load_postings(spark, data_dir, settings))


def pay_benchmarks(
    spark: SparkSession, data_dir: str, settings: Settings = SPRING_2024
) -> DataFrame:
    """Compute approximate pay quartiles by market, category, country and category-country pair."""
    postings = inputs.load_classified_postings(spark, data_dir, settings)
    return sketches.pay_benchmarks(postings, settings.min_country_rows)
