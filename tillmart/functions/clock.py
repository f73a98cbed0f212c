"""Date and timestamp helpers for the business time zone.

Sales are dated in the shop's local time zone. Every conversion specifies that zone explicitly,
so results never depend on the session or system time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIMEZONE_CONF_KEY = "spark.tillmart.businessZone"
DEFAULT_TIMEZONE = "Asia/Jakarta"

SECONDS_PER_DAY = 86_400


def get_business_timezone() -> str:
    """Return the business time zone, configurable per session via `TIMEZONE_CONF_KEY`."""
    return SparkSession.active().conf.get(TIMEZONE_CONF_KEY, DEFAULT_TIMEZONE)


def local_date(instant: Column | str) -> Column:
    """Return the date of a timestamp in the business time zone."""
    seconds = F.unix_seconds(F.from_utc_timestamp(instant, get_business_timezone()))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def wall_clock(instant: Column | str) -> Column:
    """Convert a timestamp to local time in the business time zone, as `timestamp_ntz`."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, get_business_timezone()))
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp at which a business date begins."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
    return F.to_utc_timestamp(midnight, get_business_timezone())


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert epoch microseconds, the format jobs use to record progress, to a timestamp."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def distinct_month_starts(days: Iterable[date | None]) -> set[date | None]:
    """Return the distinct month start dates for `days`, preserving `None` for missing dates."""
    return {day and day.replace(day=1) for day in days}


def months_spanned(df: DataFrame, start_date: Column, end_date: Column) -> list[str]:
    """Return the start of each month in any row's date range, as a string to support any year."""
    periods_df = df.select(month_start(start_date), month_start(end_date)).toDF(
        "first", "last"
    )
    month_diff = (
        12 * (F.year("last") - F.year("first")) + F.month("last") - F.month("first")
    )
    offsets_df = periods_df.distinct().withColumn(
        "step", F.explode(F.sequence(F.lit(0), month_diff))
    )
    months_df = offsets_df.select(
        F.add_months("first", "step").cast("string")
    ).distinct()
    return [month for (month,) in months_df.collect()]


def days_between(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before its start on {start}")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def to_business_time(value: date | datetime | None = None) -> datetime:
    """Convert `value` to the business time zone. A date maps to midnight and `None` to now."""
    zone = ZoneInfo(get_business_timezone())
    if value is None:
        return datetime.now(zone)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min, zone)
    return value.astimezone(zone) if value.tzinfo else value.replace(tzinfo=zone)


@dataclass(frozen=True)
class LoadWindow:
    """The time range covered by a run, with inclusive bounds.

    The bounds default independently: `start` to 24 hours before the run time and `end` to the
    run time. Sales that have only a date are compared with the business dates of the bounds.
    """

    run_at: datetime
    start: date | datetime | None = None
    end: date | datetime | None = None

    def bounds(self) -> tuple[datetime, datetime]:
        run_at = to_business_time(self.run_at)
        default_start = run_at.astimezone(ZoneInfo("UTC")) - timedelta(days=1)
        return to_business_time(self.start or default_start), to_business_time(
            self.end or run_at
        )

    def months(self) -> set[date]:
        start, end = self.bounds()
        return distinct_month_starts(days_between(start.date(), max(start, end).date()))

    def stamp(self) -> Column:
        """Return the run time as a timestamp literal."""
        return F.lit(to_business_time(self.run_at))

    def covers_instant(self, column: str) -> Column:
        return F.col(column).between(*self.bounds())

    def covers_date(self, column: str) -> Column:
        start, end = self.bounds()
        return F.col(column).between(start.date(), end.date())
