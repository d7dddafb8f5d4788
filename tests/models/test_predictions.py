"""Test that models outperform simple baselines on held-out days without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_marts import read_feed
from telemetry_marts.models.failure_risk import run_failure_risk
from telemetry_marts.models.load_forecast import warehouse_load_forecast
from telemetry_marts.models.query_duration import query_duration_model
from telemetry_marts.models.segments import job_behaviour_segments
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.feeds import FIXED_SETTINGS, make_feed_df

CUTOFF = FIXED_SETTINGS.days_earlier(7).as_of
CUTOFF_SQL = f"TIMESTAMPTZ '{CUTOFF}'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def source(request, data_dir):
    return str(data_dir / request.param)


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def binary_log_loss(failed, probability):
    return -np.mean(np.where(failed, np.log(probability), np.log1p(-probability)))


def test_failure_risk_outperforms_base_rate(spark, source):
    ((base_rate, expected_count),) = connect_duckdb(source).sql(f"""
        SELECT avg((result_state = 'FAILED')::INT) FILTER (start_time < {CUTOFF_SQL}),
               count(*) FILTER (start_time >= {CUTOFF_SQL})
        FROM (SELECT DISTINCT * FROM raw_job_history WHERE result_state IN ('SUCCESS', 'FAILED'))
    """).fetchall()
    scores_pdf = run_failure_risk(spark, source).toPandas()
    failed = scores_pdf.is_failed == 1
    probability = scores_pdf.failure_probability

    assert len(scores_pdf) == expected_count
    assert probability.between(0, 1, inclusive="neither").all()
    assert probability[failed].mean() > probability[~failed].mean()
    assert binary_log_loss(failed, probability) <= 0.95 * binary_log_loss(
        failed, base_rate
    )


def test_failure_risk_ignores_outcomes_unknown_at_run_start(spark, odd_feeds):
    prediction_time = FIXED_SETTINGS.days_earlier(1).as_of
    nonpositive_duration_runs = [
        {
            "job_id": job_id,
            "run_id": -1,
            "start_time": prediction_time,
            "end_time": end_time,
            "result_state": "FAILED",
        }
        for job_id, end_time in ((777, prediction_time), (778, CUTOFF))
    ]
    history_df = read_feed(spark, odd_feeds, "raw_job_history")
    history_df = history_df.union(
        make_feed_df(spark, "raw_job_history", nonpositive_duration_runs)
    )
    is_outcome_unknown = (F.col("start_time") >= CUTOFF) & (
        F.greatest("start_time", "end_time") >= prediction_time
    )
    opposite_state = F.expr(
        "decode(result_state, 'FAILED', 'SUCCESS', 'SUCCESS', 'FAILED')"
    )
    flipped_state = F.when(is_outcome_unknown, opposite_state).otherwise(
        F.col("result_state")
    )
    started_df = history_df.where(F.col("start_time") <= prediction_time)

    def collect_risk_scores(runs_df):
        scores_df = run_failure_risk(spark, {"raw_job_history": runs_df}).drop(
            "is_failed"
        )
        return collect_sorted_rows(
            scores_df.join(started_df, ["job_id", "run_id"], "left_semi")
        )

    assert (
        collect_risk_scores(history_df)
        == collect_risk_scores(history_df.withColumn("result_state", flipped_state))
        != []
    )


def test_duration_model_outperforms_training_mean(spark, source):
    ((mean_log_duration, expected_count),) = connect_duckdb(source).sql(f"""
        SELECT avg(ln(duration_ms + 1)) FILTER (start_time < {CUTOFF_SQL}),
               count(*) FILTER (start_time >= {CUTOFF_SQL})
        FROM (SELECT DISTINCT * FROM raw_query_history)
        WHERE error_message IS NULL AND duration_ms >= 0
    """).fetchall()
    scores_pdf = query_duration_model(spark, source).toPandas()

    assert len(scores_pdf) == expected_count
    assert (
        np.isfinite(scores_pdf.expected_ms).all()
        and (scores_pdf.expected_ms >= 0).all()
    )
    baseline_rmse = root_mean_square(
        np.log1p(scores_pdf.duration_ms) - mean_log_duration
    )
    assert root_mean_square(np.log(scores_pdf.slowdown)) <= 0.7 * baseline_rmse


def test_duration_model_ignores_held_out_durations(spark, odd_feeds):
    statements_df = read_feed(spark, odd_feeds, "raw_query_history")
    inflated_duration = F.col("duration_ms") * F.when(
        F.col("start_time") >= CUTOFF, 9
    ).otherwise(1)

    def predict_durations(history_df):
        warehouses_df = read_feed(spark, odd_feeds, "raw_warehouses")
        source = {"raw_query_history": history_df, "raw_warehouses": warehouses_df}
        return query_duration_model(spark, source).select("query_id", "expected_ms")

    assert_same_rows(
        predict_durations(statements_df),
        predict_durations(statements_df.withColumn("duration_ms", inflated_duration)),
    )


def test_load_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, source):
    conn = connect_duckdb(source)
    conn.from_arrow(warehouse_load_forecast(spark, source).toArrow()).create("forecast")
    (
        (
            mismatched_counts,
            horizon_hours,
            min_forecast,
            forecast_mse,
            last_week_mse,
            mean_baseline_mse,
        ),
    ) = conn.sql(
        f"""
        WITH hourly AS (
            SELECT warehouse_id, date_trunc('hour', start_time) AS hour_start,
                   count(DISTINCT query_id) AS n
            FROM raw_query_history GROUP BY ALL
        ),
        last_week AS (SELECT * REPLACE (hour_start + INTERVAL 168 HOUR AS hour_start) FROM hourly),
        usual AS (
            SELECT warehouse_id, sum(n) / (28 * 24) AS n FROM hourly
            WHERE hour_start >= {CUTOFF_SQL} - INTERVAL 28 DAY AND hour_start < {CUTOFF_SQL}
            GROUP BY ALL
        )
        SELECT count(*) FILTER (actual_queries <> coalesce(hourly.n, 0)),
               count(*) / count(DISTINCT warehouse_id),
               min(forecast_queries),
               avg((actual_queries - forecast_queries) ** 2),
               avg((actual_queries - coalesce(last_week.n, 0)) ** 2),
               avg((actual_queries - coalesce(usual.n, 0)) ** 2)
        FROM forecast
        LEFT JOIN hourly USING (warehouse_id, hour_start)
        LEFT JOIN last_week USING (warehouse_id, hour_start)
        LEFT JOIN usual USING (warehouse_id)
    """
    ).fetchall()
    assert (mismatched_counts, horizon_hours) == (0, 168) and min_forecast >= 0
    assert forecast_mse < min(last_week_mse, mean_baseline_mse)


def test_load_forecast_ignores_held_out_week(spark, odd_feeds):
    statements_df = read_feed(spark, odd_feeds, "raw_query_history")
    forecasts = [
        warehouse_load_forecast(spark, {"raw_query_history": history_df}).drop(
            "actual_queries"
        )
        for history_df in (
            statements_df,
            statements_df.where(F.col("start_time") < CUTOFF),
        )
    ]
    assert_same_rows(*forecasts)


def test_segments_are_compact_and_ordered_by_reliability(spark, source):
    jobs_pdf = job_behaviour_segments(spark, source).toPandas()
    features = np.c_[
        np.log(jobs_pdf.total_runs),
        np.log(jobs_pdf.avg_duration_minutes),
        jobs_pdf.failure_rate,
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(jobs_pdf.segment)) == [0, 1, 2, 3, 4]

    centroids = np.array(
        [points[jobs_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == jobs_pdf.segment).mean() >= 0.95
    assert (
        np.square(points - centroids[jobs_pdf.segment]).sum()
        <= 0.5 * np.square(points).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
