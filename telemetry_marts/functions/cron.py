"""Daily and weekly schedules: ``0 30 2,14 * * ?`` and ``0 0 6 ? * MON-FRI``, in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.functions.times import utc_midnight

# Ordered to match Spark's zero-based ``weekday``.
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

_HOUR_PATTERN = r"(?:2[0-3]|[01]?\d)"
_WEEKDAY_PATTERN = f"(?:{'|'.join(WEEKDAYS)})"
_SUPPORTED_CRON_PATTERN = rf"\A0 [0-5]?\d {_HOUR_PATTERN}(?:,{_HOUR_PATTERN})*+ (?:\* \* \?|\? \* {_WEEKDAY_PATTERN}(?:-{_WEEKDAY_PATTERN})?)\z"


def with_schedule(df: DataFrame, cron_col: str) -> DataFrame:
    """Add a ``schedule`` struct (minute, hours, weekday range), null if the cron is unsupported."""
    fields = F.split(cron_col, " ")
    day_range = F.replace(fields[5], F.lit("?"), F.lit(f"{WEEKDAYS[0]}-{WEEKDAYS[-1]}"))
    first_day, last_day = (
        F.find_in_set(
            F.substring_index(day_range, "-", index), F.lit(",".join(WEEKDAYS))
        )
        - 1
        for index in (1, -1)
    )
    schedule = F.struct(
        fields[1].cast("int").alias("minute"),
        F.array_distinct(F.split(fields[2], ",").cast("array<int>")).alias("hours"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
    parsed = F.when(
        F.col(cron_col).rlike(_SUPPORTED_CRON_PATTERN),
        F.when(first_day <= last_day, schedule),
    )
    return df.withColumn("schedule", parsed)


def scheduled_times(schedule: Column, days: Column) -> Column:
    """Return the run timestamps of a parsed schedule for an array of dates."""

    def get_run_times(day: Column) -> Column:
        return F.transform(
            schedule["hours"],
            lambda hour: F.timestamp_seconds(
                F.unix_seconds(utc_midnight(day))
                + hour * 3600
                + schedule["minute"] * 60
            ),
        )

    scheduled_days = F.filter(
        days,
        lambda day: F.weekday(day).between(schedule["first_day"], schedule["last_day"]),
    )
    return F.flatten(F.transform(scheduled_days, get_run_times))
