"""Analysis settings and the constant labels used in results."""

from dataclasses import dataclass
from datetime import date

UNKNOWN_COUNTRY = "Unknown"
RARE_COUNTRY = "Other (small volume)"
OTHER_CATEGORY = "Other / Uncategorised"
UNMATCHED_TIER = "unmatched"
RULE_TIERS = ("specific", "fallback")
PAY_TYPES = ("hourly", "fixed")
ALL_VALUES = "*"


@dataclass(frozen=True)
class Settings:
    """The collection calendar of a scrape, plus analysis thresholds and parameters.

    Attributes:
        collection_start: First day of regular scraping; earlier postings are backfill.
        partial_days: Days with incomplete data: the day scraping stopped and any later ones.
        outage_days: Days on which the scraper was mostly down.
        hourly_range: Inclusive range of plausible hourly rates, in dollars.
        budget_range: Inclusive range of plausible fixed budgets, in dollars.
        min_country_rows: Minimum postings for a country to be reported separately.
        min_keyword_rows: Minimum postings for a title keyword to be analysed.
        min_category_rows: Minimum postings for a category to get a trend or a pay ranking.
        fdr_alpha: False-discovery rate allowed within a family of tests.
        horizon: Volume forecast horizon, in days.
        max_terms: Maximum size of the search vocabulary.
        seed: Random seed for all sampling and random forests.
        partition_by_day: Partition the clean table by ``post_date``. This adds a shuffle on
            write, but enables partition pruning for queries over a few days of a long scrape.
    """

    collection_start: date | None = None
    partial_days: tuple[date, ...] = ()
    outage_days: tuple[date, ...] = ()
    hourly_range: tuple[float, float] = (3.0, 250.0)
    budget_range: tuple[float, float] = (5.0, 50_000.0)
    min_country_rows: int = 200
    min_keyword_rows: int = 150
    min_category_rows: int = 500
    fdr_alpha: float = 0.05
    horizon: int = 14
    max_terms: int = 60_000
    seed: int = 42
    partition_by_day: bool = False

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least one day, not {self.horizon}")
        for low, high in (self.hourly_range, self.budget_range):
            if not 0 < low <= high:
                raise ValueError(
                    f"a pay range must be positive and ascending, not {low} to {high}"
                )


# Default job settings, using the collection calendar of the February-March 2024 scrape.
SPRING_2024 = Settings(
    collection_start=date(2024, 2, 13),
    partial_days=(date(2024, 3, 24),),
    outage_days=(date(2024, 2, 15),),
)
