"""Visits of the agent's users: hand-written borders, any order of arrival, and stops."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from ledgerline.operators.visits import agent_visits
from ledgerline.plans import streams
from ledgerline.streaming import jobs
from oracle import assert_same, duck

START = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def _call(number, session, minutes, outcome="ok", logged_after=timedelta(seconds=5)):
    at = START + timedelta(minutes=minutes)
    return number, session, "sql", at, at, outcome, at + logged_after


# Made-up calls. Session a: a break of exactly 30 minutes, and one of a microsecond less.
CALLS = [
    _call(1, "a", 0), _call(2, "a", 30, "error"), _call(3, "a", 60 - 1 / 60e6, "timeout"), _call(3, "a", 60 - 1 / 60e6, "timeout"),
    _call(4, "b", 0, None), _call(5, "b", 20, logged_after=timedelta(hours=24)), _call(6, "b", 40, logged_after=timedelta(hours=24, microseconds=1)),
    _call(7, "b", 45), _call(8, "A", 1), _call(9, "b", 6000), _call(10, "b", 6029),
]
VISITS = [("A", 1, 1, 1, 0), ("a", 0, 0, 1, 0), ("a", 30, 60, 2, 2), ("b", 0, 45, 3, 0), ("b", 6000, 6029, 2, 0)]


def _minutes(df):
    """Visits with their times as rounded minutes after the start."""
    rows = df.selectExpr("session_id", "unix_micros(visit_start)", "unix_micros(visit_end)", "calls", "failed").collect()
    since = lambda micros: round((micros / 1e6 - START.timestamp()) / 60)
    return sorted((r[0], since(r[1]), since(r[2]), r[3], r[4]) for r in rows)


def _arrive(spark, landing, calls):
    spark.createDataFrame(calls, jobs.CALL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_borders_of_visits(spark):
    # The last call of b at minute 45 is 25 minutes after the one at 20; the late one at 40 plays no part.
    assert _minutes(agent_visits(spark.createDataFrame(CALLS, jobs.CALL_SCHEMA))) == VISITS
    assert agent_visits(spark.createDataFrame([], jobs.CALL_SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_visits_do_not_depend_on_the_order_of_arrival(spark, seed):
    calls = list(CALLS)
    if seed is None:
        calls.reverse()
    else:
        random.Random(seed).shuffle(calls)
    root = tempfile.mkdtemp(prefix="visits-")
    for i in range(0, len(calls), 3):
        _arrive(spark, f"{root}/landing", calls[i:i + 3])
        jobs.run_agent_visits(spark, f"{root}/landing", root, f"{root}/checkpoint", files_per_batch=1)
    assert _minutes(jobs.read_agent_visits(spark, root)) == VISITS
    assert [r["call_id"] for r in jobs.read_late_calls(spark, root).collect()] == [6]


def test_finished_visits_leave_the_working_table(spark):
    root = tempfile.mkdtemp(prefix="visits-")
    for calls in (CALLS[:9], CALLS[9:10], CALLS[10:]):
        _arrive(spark, f"{root}/landing", calls)
        jobs.run_agent_visits(spark, f"{root}/landing", root, f"{root}/checkpoint", files_per_batch=1)
    assert jobs.read_latest(spark, f"{root}/visits").count() == 1
    assert _minutes(jobs.read_agent_visits(spark, root)) == VISITS


@pytest.mark.parametrize("lost", ["commit", "visits"])
def test_a_stopped_batch_is_repeated_without_loss(spark, monkeypatch, lost):
    root = tempfile.mkdtemp(prefix="visits-")
    run = lambda: jobs.run_agent_visits(spark, f"{root}/landing", root, f"{root}/checkpoint", files_per_batch=1)
    _arrive(spark, f"{root}/landing", CALLS[:5])
    run()
    _arrive(spark, f"{root}/landing", CALLS[5:])
    real = jobs.publish

    def stop(df, *args, **named):
        if lost == "commit":
            real(df, *args, **named)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "publish", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    run()
    assert _minutes(jobs.read_agent_visits(spark, root)) == VISITS
    assert jobs.read_late_calls(spark, root).count() == 1


def test_the_stream_matches_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert os.path.exists(os.path.join(folder, "tool_calls.parquet"))
        assert_same(streams.streaming_agent_visits(spark, folder), duck(folder), streams.STREAMING_AGENT_VISITS_SQL)
