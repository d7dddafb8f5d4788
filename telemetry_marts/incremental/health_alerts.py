"""Daily health checks that keep one open alert per unhealthy job, warehouse, cluster or service."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import is_any_log_failure, is_slow, run_failed
from telemetry_marts.functions.times import DAY, utc_day
from telemetry_marts.session import scratch_path
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sources.events import log_events_with_entity
from telemetry_marts.sources.feeds import Source, read_days

ENTITY = ["entity_kind", "entity_id"]
LOG_ENTITY_KINDS = {
    "Clusters": "cluster",
    "Storage": "storage",
    "Workspace": "workspace",
}

# Each table checkpoints its last processed date as the batch number under this batch name.
PROGRESS_KEY = "checked days"


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for opening and resolving alerts. The gap between them prevents flapping.

    Attributes:
        min_bad: Minimum daily count of bad observations required to open an alert.
        open_percent: Minimum daily percentage of bad observations, also required to open an alert.
        resolve_percent: An alert resolves when the daily percentage of bad observations falls
            below this value. Days without observations do not resolve it.
    """

    min_bad: int = 3
    open_percent: float = 20
    resolve_percent: float = 5

    def __post_init__(self) -> None:
        if not 0 < self.resolve_percent <= self.open_percent <= 100:
            raise UsageError(
                "Alert shares need 0 < resolve_percent <= open_percent <= 100"
            )


class HealthAlerts:
    """Alert history in ``alerts``, with one row per open or resolve event in ``notifications``.

    Checks are incremental: each reads only unprocessed days and the alerts that are still open.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.alerts = SavedTable(spark, f"{root}/alerts", "closed_by_check")
        self.notifications = SavedTable(spark, f"{root}/notifications", "check_date")

    def check(
        self,
        source: Source,
        start_date: date,
        end_date: date,
        settings: Settings,
        thresholds: AlertThresholds = AlertThresholds(),
    ) -> None:
        """Check each UTC day through ``end_date`` exactly once, in order.

        The first check begins at ``start_date``. Later checks resume after the last checked date,
        so reruns are idempotent and days missed by the scheduler are backfilled.
        """
        if start_date > end_date:
            raise UsageError(
                f"The first date {start_date} is after the last date {end_date}"
            )
        last_checked = _get_last_checked_date(self.alerts)
        if last_checked is None or last_checked < end_date:
            next_date = last_checked + DAY if last_checked else start_date
            counts = _count_daily_observations(
                self.spark, source, next_date, end_date, settings
            )
            signals = counts.withColumn("opens", _alert_signal(thresholds))
            if last_checked:
                # Carry each open alert forward as one row holding its cumulative counts.
                open_alerts = self.alerts.read({None}).selectExpr(
                    "*", "opened_on day", "true opens"
                )
                signals = signals.unionByName(open_alerts.select(signals.columns))
            closed_by_check = F.when(F.isnotnull("resolved_on"), end_date)
            alerts = _build_alerts(signals).withColumn(
                "closed_by_check", closed_by_check
            )
            self.alerts.replace(
                alerts, {None}, Batch(PROGRESS_KEY, end_date.toordinal())
            )
        self._notify()

    def read(self) -> DataFrame:
        """Return one row per alert, with counts from ``opened_on`` to the day before resolution."""
        return self.alerts.read().drop("closed_by_check")

    def _notify(self) -> None:
        """Derive notifications from saved alerts, so a crash between the two writes loses none."""
        last_checked = _get_last_checked_date(self.alerts)
        watermark = _get_last_checked_date(self.notifications) or date(1900, 1, 1)
        recent = self.alerts.read(
            {day for day in self.alerts.dates() if not day or day > watermark}
        )
        events = recent.selectExpr(
            *ENTITY,
            "opened_on",
            "stack(2, 'opened', opened_on, 'resolved', resolved_on) AS (event, event_date)",
        )
        new_events = events.filter(F.col("event_date") > watermark).withColumn(
            "check_date", F.lit(last_checked)
        )
        self.notifications.append(
            new_events, Batch(PROGRESS_KEY, last_checked.toordinal())
        )


def health_alert_lifecycle(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Check the lookback's completed days in two runs, retry the second, and return all alerts."""
    settings = settings or Settings.default()
    root = scratch_path(spark, "alerts")
    start_date = settings.lookback_start.date()
    end_date = settings.as_of.date() - DAY
    for check_date in (start_date + (end_date - start_date) // 2, end_date, end_date):
        HealthAlerts(spark, root).check(
            source, start_date, check_date, settings, thresholds
        )
    return HealthAlerts(spark, root).read()


def _get_last_checked_date(table: SavedTable) -> date | None:
    state = table.state()
    return date.fromordinal(state.batches[PROGRESS_KEY]) if state else None


def _count_daily_observations(
    spark: SparkSession,
    source: Source,
    start_date: date,
    end_date: date,
    settings: Settings,
) -> DataFrame:
    """Count total and bad observations per entity and day, including duplicates."""

    def to_observations(
        df: DataFrame, kind: Column, id_col: str, time_col: str, is_bad: Column
    ) -> DataFrame:
        entity_id = F.col(id_col).cast("string")
        return df.select(kind, entity_id, utc_day(time_col), is_bad).toDF(
            *ENTITY, "day", "is_bad"
        )

    runs, statements, log = (
        read_days(spark, source, feed, start_date, end_date)
        for feed in ("raw_job_history", "raw_query_history", "raw_diagnostics")
    )
    events = log_events_with_entity(log).withColumn("kind", F.col("category"))
    events = events.replace(LOG_ENTITY_KINDS, subset="kind")
    observations = [
        to_observations(runs, F.lit("job"), "job_id", "start_time", run_failed()),
        to_observations(
            statements,
            F.lit("warehouse"),
            "warehouse_id",
            "start_time",
            is_slow(settings),
        ),
        to_observations(
            events, F.col("kind"), "entity", "time_generated", is_any_log_failure()
        ),
    ]
    return (
        union_by_name(observations)
        .filter("entity_id != ''")
        .groupBy(*ENTITY, "day")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("is_bad").alias("bad_observations"),
        )
    )


def _alert_signal(thresholds: AlertThresholds) -> Column:
    """Return true if a day opens an alert, false if it resolves one, and null otherwise."""
    bad = F.col("bad_observations")
    total = F.col("observations")
    is_unhealthy = (bad >= thresholds.min_bad) & (
        100 * bad >= thresholds.open_percent * total
    )
    return F.when(is_unhealthy, True).when(
        100 * bad < thresholds.resolve_percent * total, False
    )


def _build_alerts(signals: DataFrame) -> DataFrame:
    """Sessionize daily signals into alerts.

    Each healthy day ends a session. The session's alert opens on its first unhealthy day.
    """
    entity_window = Window.partitionBy(*ENTITY).orderBy("day")
    session_id = F.count_if(~F.col("opens")).over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*ENTITY, "stretch").orderBy("day")
    count_columns = ("observations", "bad_observations")
    return (
        signals.withColumn("stretch", session_id)
        .withColumn(
            "opened_on",
            F.min(F.when(F.col("opens"), F.col("day"))).over(session_window),
        )
        .filter("opened_on IS NOT NULL")
        .groupBy(*ENTITY, "opened_on")
        .agg(
            F.expr("max(day) FILTER (WHERE NOT opens) AS resolved_on"),
            *(
                F.expr(f"sum({n}) FILTER (WHERE opens IS NOT FALSE) AS {n}")
                for n in count_columns
            ),
        )
    )
