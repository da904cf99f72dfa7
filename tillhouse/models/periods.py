"""Find the date range that a table covers, ignoring outlier dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

_MIN_DAILY_VOLUME_RATIO = 0.1


def find_active_period(dates_df: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last day with at least 10% of the typical daily row count.

    `dates_df` must have a single date column. Ingestion accepts timestamps far in the past or future, so a single
    row could distort a plain min or max.
    """
    daily_counts = dict(dates_df.dropna().groupBy(*dates_df.columns).count().collect())
    # Use the row-weighted mean of the daily counts, which is barely affected by the number of outlier dates.
    typical_count = sum(count**2 for count in daily_counts.values()) / max(
        sum(daily_counts.values()), 1
    )
    active_days = [
        day
        for day, count in daily_counts.items()
        if count >= typical_count * _MIN_DAILY_VOLUME_RATIO
    ]
    return min(active_days, default=None), max(active_days, default=None)
