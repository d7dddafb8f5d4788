"""Test error template mining and incident cause ranking on telemetry with known ground truth.

All messages and events are synthetic.
"""

import random

from telemetry_marts.functions.times import HOUR
from telemetry_marts.models.error_templates import error_template_mining
from telemetry_marts.models.incidents import incident_cause_ranking
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.feeds import AS_OF, log_event, make_source

STACK_TRACE = "".join(f"\n  in module{i} line {i * 7}" for i in range(300))


def mine_template_counts(spark, messages):
    runs = [
        {"job_id": 1, "run_id": run_id, "error_message": message}
        for run_id, message in enumerate(messages)
    ]
    templates_df = error_template_mining(
        spark, make_source(spark, raw_job_history=runs + runs[:3])
    )
    return collect_sorted_rows(templates_df.select("template", "occurrences"))


def test_detects_variable_tokens_without_digits_or_quotes(spark):
    owners = ["alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple"]
    messages = [
        *(f"Lock is held by {owner}" for owner in owners),
        *(f"QUEUE  is full ({i} waiting)" for i in range(6)),
        *["Run passed its time limit"] * 5,
        " ",
    ]
    assert mine_template_counts(spark, messages) == [
        ("", 1),
        ("lock is held by <*>", 8),
        ("queue is full (<*> waiting)", 6),
        ("run passed its time limit", 5),
    ]


def test_templates_ignore_stack_traces_but_keep_trailing_cause(spark):
    messages = [
        *(f"Step {i} has failed" + STACK_TRACE * (i % 2) for i in range(10)),
        *(f"Disk {i} is nearly full" for i in range(6)),
        f"Step 77 has failed{STACK_TRACE}\nDisk 9 is nearly full",
        STACK_TRACE,
    ]
    assert mine_template_counts(spark, messages) == [
        ("", 1),
        ("disk <*> is nearly full", 6),
        ("step <*> has failed", 10),
        ("step <*> has failed\ndisk <*> is nearly full", 1),
    ]


def test_small_template_set_covers_all_sample_messages(spark, sample_feeds):
    (expected,) = connect_duckdb(sample_feeds).sql("""
        SELECT (SELECT count(error_message) FROM (SELECT DISTINCT * FROM raw_job_history)),
               (SELECT count(error_message) FROM (SELECT DISTINCT * FROM raw_query_history)),
               (SELECT count(state_message) FROM raw_clusters WHERE state = 'ERROR')
    """).fetchall()
    templates_pdf = error_template_mining(spark, sample_feeds).toPandas()
    assert tuple(templates_pdf[["runs", "statements", "clusters"]].sum()) == expected
    assert len(templates_pdf) <= templates_pdf.distinct_messages.sum() / 30


def test_attributes_incident_to_failure_spike_not_chronic_failures(spark):
    rng = random.Random(0)
    incident_hours = {AS_OF + 20 * HOUR, AS_OF + 21 * HOUR}
    runs_only_spike_hour = AS_OF + 40 * HOUR
    events, runs = [], []
    for hour in (AS_OF + i * HOUR for i in range(60)):
        failure_rates = {
            "flaky": 0.3,
            "healthy": 0.01,
            "broken": 0.9 if hour in incident_hours else 0.01,
        }
        for account, rate in list(failure_rates.items()) * 30:
            status = "Failed" if rng.random() < rate else "Succeeded"
            events.append(
                log_event("Storage", status, hour, storage_account_name=account)
            )
        for job_id in range(40):
            failed = rng.random() < (
                0.5 if hour in (*incident_hours, runs_only_spike_hour) else 0.05
            )
            result = {"result_state": "FAILED" if failed else "SUCCESS"}
            runs.append(
                {"job_id": job_id, "run_id": len(runs), "start_time": hour, **result}
            )

    source = make_source(spark, raw_diagnostics=events, raw_job_history=runs)
    causes_df = incident_cause_ranking(spark, source, top=1)
    assert collect_sorted_rows(
        causes_df.select("incident_start", "incident_end", "dimension", "cause")
    ) == [
        (min(incident_hours), max(incident_hours) + HOUR, "storage_account", "broken")
    ]
