"""Hostile values, missing tables and extreme amounts. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.entities import ORDERS
from ledgerline.functions.json import kind, number_like, strict_parse
from ledgerline.operators.monitoring import lag_time_series
from ledgerline.operators.reports import revenue_summary
from ledgerline.operators.state import merge_changes
from ledgerline.plans import jobs

VALUES = {'{"a":1}': True, ' [1] ': True, '{"a":1},0]': False, '{"a":1},2] junk': False, '{"a":1} x': False, "NaN": False}
PRICES = {'"12.5"': 12.5, '" 1e3 "': 1000.0, "7": 7.0, '"12.5d"': None, '"0x1p3"': None, '"NaN"': None}


def test_only_whole_documents_decode(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "v string").select("v", strict_parse(F.col("v"))[0].alias("ok"))
    assert {r["v"]: r["ok"] for r in rows.collect()} == VALUES


def test_price_text_is_a_plain_number(spark):
    rows = spark.createDataFrame([(v,) for v in PRICES], "v string")
    rows = rows.select("v", F.try_parse_json("v").alias("j")).withColumn("j__k", F.expr(kind("j")))
    rows = rows.select("v", F.expr(number_like("j")).alias("n"))
    assert {r["v"]: r["n"] for r in rows.collect()} == PRICES


def test_a_huge_price_keeps_every_group(spark):
    orders = spark.createDataFrame(
        [("a", "NEW", 1, 1e40), ("a", "NEW", 1, 2.0), ("b", "NEW", 2, 0.125), ("c", "NEW", 1, None)],
        "customer_id string, status string, quantity int, total_price double",
    )
    found = {r["customer_id"]: r["total_revenue_eur"] for r in revenue_summary(orders).collect()}
    assert found == {"a": pytest.approx(1e40), "b": 0.13, "c": None}


def test_missing_changelog_reads_as_empty(spark, tmp_path):
    scan = jobs.changelog_scan(spark, str(tmp_path))
    assert scan.count() == 0 and "cdc_lsn" in scan.columns


def test_merge_drops_rows_without_a_key(spark):
    stored = spark.createDataFrame([], ORDERS.state_schema())
    blank = stored.union(spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema]))
    changes = stored.drop("_last_synced_at")
    assert merge_changes(blank, changes, ORDERS).count() == 0


def test_greatest_lag_per_hour(spark):
    rows = [("s", "2026-03-04 01:10:00", "0/30", "0/10"), ("s", "2026-03-04 01:50:00", "0/40", "0/30"), ("s", "2026-03-04 02:00:00", "0/50", None)]
    samples = spark.createDataFrame(rows, "slot_name string, at string, current_wal_lsn string, confirmed_flush_lsn string")
    found = lag_time_series(samples.withColumn("sampled_at", F.to_timestamp("at"))).orderBy("hour").collect()
    assert [r["max_lag_bytes"] for r in found] == [32, None]
