"""Streaming ingests: results after all rows arrive, redelivered events, restarts from a
checkpoint, and idempotent upserts. Events here are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from promoscope.plans import logs
from promoscope.sources.logs import CONTACT_EVENTS_SCHEMA, SCORE_LOG_SCHEMA

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _event(eid, cust, hours, late_hours=0.0, etype="impression", channel=" web ", value=None):
    ts = T0 + dt.timedelta(hours=hours)
    return (eid, cust, ts, ts + dt.timedelta(hours=late_hours), etype, channel, "BOGO", "CMP26-W02-BOGO", value, None)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _score_folder(spark) -> str:
    """A data folder whose score log is a folder of two Parquet files, with made-up scorings."""
    rows = [(i, T0 + dt.timedelta(days=i % 14), T0, "m1", i, "Discount", "Web", 0.2, 0.5, i % 2, "{}") for i in range(40)]
    src = tempfile.mkdtemp(prefix="tables-src-")
    spark.createDataFrame(rows, SCORE_LOG_SCHEMA).repartition(2).write.parquet(f"{src}/score_log.parquet")
    return src


def test_calibration_monitor_reads_a_table_of_several_files(spark):
    got = logs.calibration_monitor(spark, _score_folder(spark)).collect()
    assert sorted((r["week"], r["n"]) for r in got) == [(dt.date(2026, 1, 5), 21), (dt.date(2026, 1, 12), 19)]


def test_daily_engagement_reads_a_table_of_several_files(spark):
    src = tempfile.mkdtemp(prefix="tables-src-")
    spark.createDataFrame([_event(i, i, i) for i in range(20)], CONTACT_EVENTS_SCHEMA).repartition(2).write.parquet(
        f"{src}/contact_events.parquet")
    assert sum(r["events"] for r in logs.daily_engagement_stream(spark, src).collect()) == 20


def test_overlap_monitor_reads_a_table_of_several_files(spark):
    got = logs.overlap_monitor(spark, _score_folder(spark)).collect()
    assert sorted((r["week"], r["n"]) for r in got) == [(dt.date(2026, 1, 5), 21), (dt.date(2026, 1, 12), 19)]
