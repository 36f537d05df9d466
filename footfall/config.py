"""Job configuration and defaults."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ListingRules:
    """Rules for selecting a page's listing table and filtering its rows.

    Attributes:
        year: Only counts for this year are kept. Also the default for cells that do not specify a year.
        min_visitors: Only counts strictly above this threshold are kept.
        table_pattern: Java regular expression that identifies the listing table. Defaults to the year's heading.
    """

    year: int = 2024
    min_visitors: int = 1_250_000
    table_pattern: str | None = None

    @property
    def table_regex(self) -> str:
        return self.table_pattern or f"Visitors in {self.year}"


@dataclass(frozen=True)
class AliasRule:
    """Override the lookup key when the city and country contain all the given words (case-insensitive)."""

    city_words: tuple[str, ...]
    country_words: tuple[str, ...]
    lookup_city: str
    lookup_country: str


# Places treated as part of a larger city. The first matching rule applies.
ALIAS_RULES = (
    AliasRule(("vatican",), ("vatican",), "Rome", "Italy"),
    AliasRule(("london", "south kensington"), (), "London", "United Kingdom"),
)


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and rate limit settings for a web service.

    Attributes:
        attempts: Maximum attempts per key, including the first. Rate-limited calls do not count.
        wait_seconds: Delay before retrying failed keys.
        concurrency: Maximum concurrent calls across the cluster.
        calls_per_hour: The service's rate limit, if any. Calls are throttled to stay within it.
        quota_wait_seconds: Backoff for a connection that is rate-limited despite throttling.
    """

    attempts: int = 3
    wait_seconds: float = 1.0
    concurrency: int = 8
    calls_per_hour: float | None = None
    quota_wait_seconds: float = 60.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.concurrency < 1:
            raise ValueError("attempts and concurrency must be at least 1")


@dataclass(frozen=True)
class Holdout:
    """Test fraction and seed for the train/test split."""

    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1")
