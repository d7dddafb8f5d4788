"""Segment jobs by run frequency, duration and reliability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize_and_count
from telemetry_marts.functions.rules import run_failed
from telemetry_marts.functions.times import MINUTE, ms_to_unit
from telemetry_marts.functions.values import flag
from telemetry_marts.sources.events import deduplicate_runs
from telemetry_marts.sources.feeds import Source, read_feed

# Counts and durations span orders of magnitude, so they are log-transformed.
FEATURE_EXPRESSIONS = ("ln(total_runs)", "ln(avg_duration_minutes)", "failure_rate")


def job_behaviour_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster jobs with k-means, so that alert rules can be set per segment.

    Segments are numbered from most to least reliable.
    """
    history = read_feed(spark, source, "raw_job_history").filter("duration_ms > 0")
    jobs, job_count = materialize_and_count(
        deduplicate_runs(history, "duration_ms", flag(run_failed()).alias("failed"))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("total_runs"),
            ms_to_unit(MINUTE, F.avg("duration_ms")).alias("avg_duration_minutes"),
            F.avg("failed").alias("failure_rate"),
        )
    )
    if job_count < 2:
        return jobs.withColumn("segment", F.lit(0))

    feature_df = _with_standardized_features(jobs)
    model = KMeans(
        featuresCol="point", k=segments, initSteps=3, tol=0.01, maxIter=50, seed=0
    ).fit(feature_df)
    failure_rates = [
        centroid[FEATURE_EXPRESSIONS.index("failure_rate")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_reliability = sorted(
        range(len(failure_rates)), key=failure_rates.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_reliability), F.col("prediction")) - 1
    return model.transform(feature_df).select(
        *jobs.columns, segment.cast("int").alias("segment")
    )


def _with_standardized_features(jobs: DataFrame) -> DataFrame:
    """Add a vector of features scaled to mean 0 and variance 1; constant features become 0."""
    stats = jobs.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature}))"
            for feature in FEATURE_EXPRESSIONS
        )
    )
    scaled = [
        (F.expr(feature) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_EXPRESSIONS, stats.first())
    ]
    return jobs.withColumn("point", array_to_vector(F.array(*scaled)))
