"""Analyst-facing views over the silver tables."""

from __future__ import annotations

from collections.abc import Iterable

from telemetry_marts.operators import joins
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts

# Maps each view to its source table in the silver layer.
VIEW_TABLES = {
    "infra_health_view": "infra_health",
    "pipeline_health_view": "pipeline_health",
    "data_product_health_view": "table_accessibility",
}


def publish_views(
    marts: Marts, settings: Settings, view_names: Iterable[str] = VIEW_TABLES
) -> None:
    """Create or replace views in the silver namespace. Their source tables must already exist."""
    queries = {
        "infra_health_view": _cluster_success_rates_sql(),
        "pipeline_health_view": _runs_with_job_totals_sql(),
        "data_product_health_view": _table_access_status_sql(settings),
    }
    for name in view_names:
        marts.publish_view("silver", name, queries[name])


def _cluster_success_rates_sql() -> str:
    return """
        SELECT cluster_id, cluster_name, state, monitor_startup_attempts, monitor_startup_success,
               try_divide(monitor_startup_success, monitor_startup_attempts)
                   AS monitor_startup_success_rate,
               cluster_age_hours
        FROM {layer}.infra_health
    """


def _runs_with_job_totals_sql() -> str:
    """Build the query that adds per-job totals to each run.

    A window over ``job_id`` would put all runs of a hot job in one task, so the totals are
    aggregated once and joined back instead. Totals for hot jobs are broadcast. Their runs need no
    match in the second join, so their join keys are salted to avoid skew.
    """
    metrics = ("total_runs", "failed_runs", "avg_duration_minutes")
    return f"""
        WITH totals AS (
            SELECT job_id, struct(
                count(*) AS total_runs,
                sum(is_failed) AS failed_runs,
                avg(duration_minutes) AS avg_duration_minutes
            ) AS figures
            FROM {{layer}}.pipeline_health
            GROUP BY job_id
        ),
        busy AS (
            SELECT * FROM totals
            WHERE figures.total_runs > {joins.ROWS_PER_SLICE}
            ORDER BY figures.total_runs DESC, job_id
            LIMIT {joins.MAX_SLICED_KEYS}
        ),
        runs AS (
            SELECT job_id, name, state, result_state, xxhash64(run_id, _metadata.row_index) AS salt
            FROM {{layer}}.pipeline_health
        )
        SELECT /*+ BROADCAST(busy) */
               runs.job_id, name AS job_name, state AS pipeline_state, result_state,
               {", ".join(f"coalesce(busy.figures, totals.figures).{n} AS {n}" for n in metrics)}
        FROM runs
        LEFT JOIN busy ON runs.job_id <=> busy.job_id
        LEFT JOIN totals ON if(busy.figures IS NULL, runs.job_id, salt) <=> totals.job_id
    """


def _table_access_status_sql(settings: Settings) -> str:
    reference_time = (
        "now()" if settings.live_views else f"TIMESTAMP '{settings.as_of.isoformat()}'"
    )
    cutoff = f"timestamp_micros(unix_micros({reference_time}) - {settings.stale_days} * 86400000000)"
    return f"""
        SELECT *, if(last_access_time < {cutoff}, 'stale', 'active') AS access_status
        FROM {{layer}}.table_accessibility
    """
