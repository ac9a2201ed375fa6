"""SQL statements of what some jobs return, for checking them with another engine.

Each constant is plain SQL over views named after the input tables
(``order_changes``, ``quarantine_log``, ...), written for DuckDB. The tests
run the job in Spark and the statement in DuckDB and compare the rows.
"""

_CHANGE_AUDIT = """
SELECT op AS operation_type,
       CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
               WHEN 'r' THEN 'SNAPSHOT_READ' ELSE 'UNKNOWN' END AS operation_name,
       count(*) AS event_count,
       min(ingested_at) AS first_seen_at,
       max(ingested_at) AS latest_seen_at
FROM {table}
GROUP BY op
ORDER BY event_count DESC, operation_type NULLS LAST
"""

ORDERS_CHANGE_AUDIT_SQL = _CHANGE_AUDIT.format(table="order_changes")
INVENTORY_CHANGE_AUDIT_SQL = _CHANGE_AUDIT.format(table="stock_changes")

LATEST_ORDER_CHANGE_PER_KEY_SQL = """
SELECT key, event_id, op, cdc_lsn, ts_ms, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY key ORDER BY cdc_lsn DESC, ts_ms DESC, ingested_at DESC, "offset" DESC) AS rn
  FROM order_changes WHERE key IS NOT NULL)
WHERE rn = 1
"""

QUARANTINE_SUMMARY_SQL = """
SELECT error_type, topic, count(*) AS messages, count(DISTINCT event_id) AS distinct_events,
       min(quarantined_at) AS first_at, max(quarantined_at) AS last_at
FROM quarantine_log
GROUP BY error_type, topic
ORDER BY messages DESC, error_type NULLS LAST, topic NULLS LAST
"""

QUARANTINE_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', quarantined_at) AS DATE) AS quarantine_date, error_type,
       count(*) AS rejects, count(DISTINCT entity) AS entities
FROM quarantine_log
GROUP BY 1, 2
"""

_BOTH_CHANGELOGS = """
  SELECT 'orders' AS entity, * FROM order_changes
  UNION ALL
  SELECT 'inventory' AS entity, * FROM stock_changes
"""

REDELIVERY_REPORT_SQL = f"""
WITH c AS ({_BOTH_CHANGELOGS}),
per_change AS (SELECT entity, key, op, cdc_lsn, ts_ms, count(*) AS n FROM c GROUP BY ALL),
changes AS (
  SELECT entity, sum(n)::BIGINT AS rows, count(*) AS distinct_changes,
         count(*) FILTER (WHERE n > 1) AS redelivered_changes
  FROM per_change GROUP BY entity),
ids AS (SELECT entity, count(DISTINCT event_id) AS distinct_event_ids FROM c GROUP BY entity)
SELECT entity, rows, distinct_changes, redelivered_changes,
       rows - distinct_changes AS extra_rows, distinct_event_ids
FROM changes JOIN ids USING (entity)
"""

CHANGE_RATE_BY_HOUR_SQL = f"""
WITH c AS ({_BOTH_CHANGELOGS})
SELECT entity, date_trunc('hour', ingested_at) AS hour, op, count(*) AS events
FROM c GROUP BY ALL
"""

SOURCE_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM change_messages
WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY topic, "partition"
"""

LATENCY_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM event_timings),
runs AS (
  SELECT run_id,
         count(*) FILTER (WHERE status = 'success' AND latency_ms IS NOT NULL) AS events_processed,
         (max(epoch_us(started_at) + latency_ms * 1000) FILTER (WHERE latency_ms IS NOT NULL)
          - min(epoch_us(started_at)) FILTER (WHERE latency_ms IS NOT NULL)) / 1e6 AS total_time_sec
  FROM t GROUP BY run_id),
ok AS (
  SELECT run_id, min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms,
         quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
         quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms
  FROM t WHERE status = 'success' AND latency_ms IS NOT NULL GROUP BY run_id)
SELECT runs.run_id, events_processed, total_time_sec,
       CASE WHEN events_processed > 0 AND total_time_sec <> 0
            THEN events_processed / total_time_sec END AS throughput_eps,
       min_ms, mean_ms, p50_ms, p95_ms, p99_ms, max_ms
FROM runs LEFT JOIN ok USING (run_id)
"""

# Job name -> SQL stating what it returns.
EXPECTED_SQL = {
    "change_audit": ORDERS_CHANGE_AUDIT_SQL,
    "inventory_change_audit": INVENTORY_CHANGE_AUDIT_SQL,
    "latest_per_key": LATEST_ORDER_CHANGE_PER_KEY_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "quarantine_by_day": QUARANTINE_BY_DAY_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "change_rate_by_hour": CHANGE_RATE_BY_HOUR_SQL,
    "source_offsets": SOURCE_OFFSETS_SQL,
    "latency_profile": LATENCY_PROFILE_SQL,
}
