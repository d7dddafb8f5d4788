"""Small feeds made up almost entirely of edge-case values.

All data is synthetic, including the email addresses and the deliberately malformed JSON.
Values have low cardinality to produce duplicate keys, tied timestamps and rows exactly on cutoffs.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any

from telemetry_marts.functions.times import HOUR, MAX_EPOCH_MS, MICROSECOND, MINUTE
from tests.feeds import AS_OF, at, epoch_ms

MAX_INT64 = 2**63 - 1
CLUSTER_IDS = ("c1", "c2", "c3", "C1", " c1", "", "7", "größe")
CATEGORIES = (*["Clusters", "Storage", "Workspace"] * 5, "Audit", "storage", None)
JOB_IDS = (1, 1, 1, 2, 3, 4, -5, MAX_INT64)
TABLES = [f"{catalog}.s.t{n}" for catalog in ("a", "b") for n in range(7)]
USERS = ("ann@corp.example", "ANN@corp.example ", "bo@corp.example", "", " ", None)
MESSAGES = (
    "",
    "Disk 12 is full",
    "DISK  7 is\tfull \n  at frame 3",
    "No table 'a' or 'b1' or 'c",
    "Größe 3 überschritten",
    "\nonly a trace",
)

# The cutoffs, the as-of time, a Sunday midnight, and a date before the lookback window.
ANCHOR_TIMES = [
    at(f"2024-{day}") for day in ("01-04", "01-22", "01-27", "02-01", "02-02", "02-03")
]
ANCHOR_TIMES.append(at("2023-12-22"))
TIME_OFFSETS = [
    minutes * MINUTE for minutes in (-361, -60, -30, -5, 0, 0, 5, 10, 30, 60, 360)
]

# Placeholders that exporters write for missing timestamps.
SENTINEL_TIMESTAMPS = (
    None,
    None,
    None,
    at("1900-01-01"),
    at("1970-01-01"),
    at("9999-12-31"),
)

Row = dict[str, Any]


def generate_edge_case_rows(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every feed, satisfying only the constraints that the feeds guarantee."""
    generator = _RowGenerator(seed)
    return {
        "raw_diagnostics": generator.rows(900, generator.log_event),
        "raw_query_history": generator.rows(260, generator.statement),
        "raw_job_runs": generator.rows(120, generator.listed_run),
        "raw_job_history": generator.rows(330, generator.recorded_run),
        "raw_jobs": generator.rows(24, generator.job),
        "raw_clusters": [
            generator.cluster(name) for name in (*CLUSTER_IDS[1:], *"defghijklmnop")
        ],
        "raw_cluster_metadata": generator.rows(30, generator.cluster_version),
        "raw_dlt_definitions": generator.rows(25, generator.flow),
        "raw_warehouses": [
            generator.warehouse(name) for name in ("w1", "w2", "W1", "unused")
        ],
        "raw_tables": [
            generator.table(name) for name in (*TABLES[1:], "A.s.t1", "c.s.größe")
        ],
        "raw_listing_lines": [generator.line(index) for index in range(400)],
        "raw_log_shards": [generator.shard(index) for index in range(25)],
        "raw_job_polls": generator.rows(len(ANCHOR_TIMES) * 6, generator.job_poll),
    }


class _RowGenerator(random.Random):
    def one(self, *choices: Any) -> Any:
        return self.choice(choices)

    def rows(self, count: int, row_factory: Callable[[int], Row]) -> list[Row]:
        rows = [row_factory(index) for index in range(count)]
        rows += self.choices(rows, k=count // 6) + rows[:1] * (count // 10)
        self.shuffle(rows)
        return rows

    def instant(self) -> datetime:
        jitter = self.one(0, 0, 0, 1, -1) * MICROSECOND
        return self.choice(ANCHOR_TIMES) + self.choice(TIME_OFFSETS) + jitter

    def time(self) -> datetime | None:
        return (
            self.choice(SENTINEL_TIMESTAMPS) if self.random() < 0.08 else self.instant()
        )

    def after(self, start: datetime | None) -> datetime | None:
        if start in SENTINEL_TIMESTAMPS or self.random() < 0.1:
            return self.time()
        return start + self.one(0, -5, 5, 5, 10, 30, 90, 3000) * MINUTE

    def listed_time(self) -> int | None:
        valid_ms = epoch_ms(self.instant())
        edge_case = self.one(
            None, 0, 0, -1, valid_ms * 1000, MAX_EPOCH_MS, MAX_EPOCH_MS + 1, MAX_INT64
        )
        return edge_case if self.random() < 0.3 else valid_ms

    def json_text(self, value: Row) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.one(True, False), indent=self.one(None, None, 1)
        )
        if self.random() < 0.85:
            return text
        malformed = (
            text[:-1],
            text + "}",
            text * 2,
            text.replace('"', "'"),
            text + '],"next":[',
        )
        return self.one(
            None, "", "null", f"[{text}]", f'{{"inner": {text}}}', *malformed
        )

    def log_event(self, _: int) -> Row:
        event_time = self.time()
        payload = {
            self.one(*["ClusterId"] * 9, "clusterid"): self.one(
                *CLUSTER_IDS, "c2", "c2", 7, None
            ),
            "storage_account_name": self.one(
                "st1", "st1", "st1", "st1", "st2", "", None
            ),
            "request_id": self.one("r1", "r2", "r3", "r4", 9, "", None),
            "operation": self.one("read", "write", "start", None),
            "reason": self.one("QUOTA", "it's {gone}", None),
            "latency_ms": self.one(5, 5, 80, 900, -1, "slow", None),
        }
        return {
            "time_generated": event_time,
            "category": self.choice(CATEGORIES),
            "status_s": self.one(
                "Started",
                "Succeeded",
                "Failed",
                "Failed",
                "Failed",
                "Unavailable",
                "failed",
                None,
            ),
            "properties_s": self.json_text(payload),
            "resource_id": self.one("ws1", "ws1", "ws2", "WS1", "", None),
            "time_received": self.after(event_time) or AS_OF,
        }

    def query_text(self) -> str | None:
        source_index = self.randrange(len(TABLES) - 1)
        source = TABLES[source_index]
        target = TABLES[source_index + self.one(1, 1, 1, 0, -1)]
        return self.one(
            None,
            "<hidden>",
            f"INSERT INTO {target} SELECT * FROM\n\t{source.upper()}",
            f"merge into {target} using {source} on x = 'into z.z.z'",
            f"select 1.5, x1, 2x, 'it''s' from {source} JOIN {source} join {target}.extra",
            f"SELECT É, datefrom {source} WHERE id IN (1, 2 ,3,'a') AND note = 'open",
            f"  select  É, datefrom {source} where id in (4) and note = 'open",
        )

    def statement(self, index: int) -> Row:
        start = self.time()
        return {
            "query_id": f"{self.one('q', 'Q', 'é')}{index}",
            "query_text": self.query_text(),
            "statement_type": self.one("SELECT", "INSERT", "select", None),
            "duration_ms": self.one(
                None, 0, -1, 12, 30_000, 30_001, 30_001, 10**12, index * 997
            ),
            "user_email": self.choice(USERS),
            "warehouse_id": self.one("w1", "w1", "w2", "gone", None),
            "catalog_name": self.one("a", "b", "A", "other", None),
            "start_time": start,
            "end_time": self.after(start),
            "error_message": self.choice(MESSAGES) if self.random() < 0.3 else None,
            "rows_produced": self.one(None, 0, 3),
            "data_scanned_bytes": self.one(None, 0, -1, 10**6, 10**15),
        }

    def result(self) -> str | None:
        return self.one(
            *["SUCCESS"] * 5, *["FAILED"] * 3, "CANCELED", "TIMEDOUT", "failed", None
        )

    def listed_run(self, _: int) -> Row:
        state = {
            "result_state": self.result(),
            "life_cycle_state": self.one("RUNNING", "É", None),
        }
        return {
            "run_id": self.randrange(70),
            "job_id": self.one(*JOB_IDS, 99, None),
            "state": self.one(state, state, state, None),
            "start_time": self.listed_time(),
            "end_time": self.listed_time(),
            "trigger": self.one("PERIODIC", None),
            "attempt_number": self.one(None, -1, 0, 0, 1, 2),
        }

    def recorded_run(self, index: int) -> Row:
        start = self.time()
        return {
            "job_id": 99 if index < 5 else self.choice(JOB_IDS),
            "run_id": 20 + abs(index - 5),
            "start_time": start,
            "end_time": self.after(start),
            "duration_ms": self.one(
                None, 0, -7, 60_000, 60_000, 59_999, 10**12, 1_000 + index
            ),
            "trigger_type": self.one("PERIODIC", "PERIODIC", "RETRY", "periodic", None),
            "result_state": self.result(),
            "error_message": self.one(None, *MESSAGES),
        }

    def job(self, _: int) -> Row:
        supported_crons = (
            "0 0 0 * * ?",
            "0 55 23,5,23 * * ?",
            "0 0 0 ? * MON-FRI",
            "0 30 0 ? * SAT",
        )
        unsupported_crons = (
            "0 0 0 ? * FRI-MON",
            "0 60 0 * * ?",
            "0 0 0 * * ?\n",
            "at night",
            None,
        )
        schedule = {
            "cron": self.one(*supported_crons, *supported_crons, *unsupported_crons),
            "pause_status": self.one("PAUSED", "UNPAUSED", "paused", None),
        }
        settings = {
            "name": self.one("load", "load", "Load ", "größe", None),
            "schedule": self.one(schedule, schedule, schedule, None),
            "max_concurrent_runs": self.one(None, 0, 1, 3),
            "timeout_seconds": self.one(None, 0, -1, 60, 60, 10**15),
        }
        return {
            "job_id": self.one(*JOB_IDS, 6, 7),
            "settings": self.one(*[settings] * 6, None),
        }

    def job_poll(self, index: int) -> Row:
        job_index, poll_index = divmod(index, len(ANCHOR_TIMES))
        settings = self.one(
            {"name": "load"}, {"name": "load"}, {}, self.job(index)["settings"]
        )
        return {
            "job_id": JOB_IDS[2 + job_index],
            "polled_at": ANCHOR_TIMES[poll_index],
            "settings": settings,
        }

    def cluster(self, cluster_id: object) -> Row:
        return {
            "cluster_id": cluster_id,
            "state": self.one(
                "RUNNING", "RUNNING", "ERROR", "TERMINATED", "running", None
            ),
            "state_message": self.one(None, *MESSAGES),
            "start_time": self.listed_time(),
            "terminated_time": self.one(0, self.listed_time(), self.listed_time()),
            "node_type_id": self.one("small", "large", None),
            "spark_version": self.one("v1", "v2", None),
            "num_workers": self.one(None, -2, 0, 8),
            "autotermination_minutes": self.one(None, 0, 30),
            "creator_user_name": self.choice(USERS),
        }

    def cluster_version(self, _: int) -> Row:
        last_activity = self.one(self.time(), self.time(), AS_OF - 2 * HOUR)
        return {
            "cluster_id": self.one(*CLUSTER_IDS, *"defghxyz"),
            "last_activity_time": last_activity,
        }

    def flow(self, _: int) -> Row:
        def make_update() -> Row | None:
            fields = {
                "update_id": self.one("u1", "u2", None),
                "state": self.one("FAILED", "COMPLETED", "failed", None),
                "creation_time": self.one(1, 2, None),
            }
            return self.one(fields, fields, fields, {}, None)

        return {
            "pipeline_id": self.one("p1", "p2", "p3", "P1"),
            "name": self.one("flow", None),
            "state": self.one("ACTIVE", "RUNNING", "active", None),
            "cluster_id": self.one("c1", "c2", "c3", None),
            "latest_updates": self.one(
                None, [], [make_update() for _ in range(4)], [make_update()]
            ),
        }

    def warehouse(self, warehouse_id: str) -> Row:
        return {
            "id": warehouse_id,
            "name": self.one("bi", None),
            "cluster_size": self.one("Small", "Huge", None),
            "auto_stop_mins": self.one(10, 10, 30, 0, -1, None),
            "enable_photon": self.one(True, False, None),
        }

    def table(self, qualified_name: str) -> Row:
        return {
            **dict(
                zip(
                    ("catalog_name", "schema_name", "table_name"),
                    qualified_name.split("."),
                )
            ),
            "table_type": self.one(*["BASE TABLE"] * 6, "VIEW", "base table"),
            "table_size_bytes": self.one(None, 0, 10**13),
            "last_altered_at": self.time(),
            "last_access_time": self.time(),
        }

    def line(self, line_id: int) -> Row:
        listing = self.one("clusters", "jobs", "job_runs")
        body = {
            "clusters": self.cluster(self.one(*CLUSTER_IDS, 7)),
            "jobs": self.job(line_id),
            "job_runs": self.listed_run(line_id),
        }[listing]
        int_fields = [name for name, value in body.items() if isinstance(value, int)]
        if int_fields and self.random() < 0.2:
            body[self.choice(int_fields)] = self.one(
                "12", 1.5, 2.0, True, [1], {"n": 1}, None
            )
        return {
            "line_id": line_id,
            "listing": self.one(*[listing] * 20, listing.upper()),
            "polled_at": AS_OF + timedelta(hours=12) * self.randrange(7),
            "body": self.json_text({**body, "unknown": 1}),
        }

    def shard(self, shard_id: int) -> Row:
        column_names = (
            "time_generated",
            "category",
            "status_s",
            "properties_s",
            "level",
            "Level",
            None,
        )
        timestamps = (
            "2024-01-05T10:00:00.123456Z",
            "2024-01-05T10:00:00+05:45",
            "2024-13-05T10:00:00Z",
        )

        def make_row_values() -> list[str | None] | None:
            values = self.choices((*timestamps, "n/a", "", None), k=self.randrange(8))
            return self.one(None, *[values] * 5)

        return {
            "shard_id": shard_id,
            "column_names": self.choices(column_names, k=self.randrange(7)),
            "row_values": self.one(
                None, [], *[[make_row_values() for _ in range(4)] * 2] * 4
            ),
        }
