"""Operational reports: ingestion counters, latency, replication health, redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.positions import hex_pair_to_long
from ledgerline.operators import validation as V
from ledgerline.operators.ranking import exact_percentiles, with_global_rank, with_neighbours

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


# -- ingestion ---------------------------------------------------------------------


def ingest_counters(classified: DataFrame) -> DataFrame:
    """The four run counters: processed, changelog appends, upsert attempts, quarantined."""
    accepted = F.count_if(F.col("status") == V.ACCEPTED)
    return classified.agg(
        F.count(F.lit(1)).cast("bigint").alias("processed_events"),
        accepted.cast("bigint").alias("bronze_appended"),
        accepted.cast("bigint").alias("silver_upserts"),
        F.count_if(F.col("status") == V.QUARANTINED).cast("bigint").alias("quarantined_errors"),
    )


def _run_profile(timings: DataFrame, percentiles_df: DataFrame) -> DataFrame:
    ok = (F.col("status") == "success") & F.col("latency_ms").isNotNull()
    has_latency = F.col("latency_ms").isNotNull()
    start_us = F.unix_micros("started_at")
    end_us = start_us + (F.col("latency_ms") * 1000)
    base = timings.groupBy("run_id").agg(
        F.count_if(ok).cast("bigint").alias("events_processed"),
        F.min(F.when(has_latency, start_us)).alias("_first_us"),
        F.max(F.when(has_latency, end_us)).alias("_last_us"),
        F.min(F.when(ok, F.col("latency_ms"))).alias("min_ms"),
        F.avg(F.when(ok, F.col("latency_ms"))).alias("mean_ms"),
        F.max(F.when(ok, F.col("latency_ms"))).alias("max_ms"),
    )
    total = ((F.col("_last_us") - F.col("_first_us")) / F.lit(1_000_000.0)).alias("total_time_sec")
    out = base.select("*", total).join(percentiles_df, "run_id", "left")
    return out.select(
        "run_id",
        "events_processed",
        "total_time_sec",
        F.when(
            F.col("events_processed") > 0,
            F.try_divide(F.col("events_processed").cast("double"), F.col("total_time_sec")),
        ).alias("throughput_eps"),
        "min_ms", "mean_ms",
        *[F.col(c) for c in PERCENTILES],
        "max_ms",
    )


def _successful(timings: DataFrame) -> DataFrame:
    return timings.where((F.col("status") == "success") & F.col("latency_ms").isNotNull())


def latency_profile(timings: DataFrame) -> DataFrame:
    """Per run: successful events, elapsed time, events/s, min, mean, exact percentiles, max.

    Exact repeats count once. Percentiles interpolate linearly at rank
    ``p * (n - 1)``; they are computed with a distributed sort, so a run that
    holds most of the table is still spread over many tasks.
    """
    rows = timings.distinct()
    pct = exact_percentiles(_successful(rows), ["run_id"], "latency_ms", PERCENTILES)
    return _run_profile(rows, pct)


def latency_profile_approx(timings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``latency_profile`` with ``percentile_approx`` percentiles.

    The rank error is at most ``n / accuracy`` (0.01% of ``n`` by default,
    well inside 1%), in one aggregation pass with a bounded sketch per run.
    """
    rows = timings.distinct()
    pct = (
        _successful(rows)
        .groupBy("run_id")
        .agg(
            F.percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy).alias("_p")
        )
        .select("run_id", *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILES)])
    )
    return _run_profile(rows, pct)


def throughput_by_batch_size(timings: DataFrame) -> DataFrame:
    """Runs compared by batch size: runs, events, time, events/s and median run p50."""
    rows = timings.distinct()
    sizes = (
        rows.groupBy("run_id", "batch_size")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(F.max_by("batch_size", F.struct(F.col("_n"), -F.col("batch_size"))).alias("batch_size"))
    )
    pct = exact_percentiles(_successful(rows), ["run_id"], "latency_ms", PERCENTILES)
    per_run = _run_profile(rows, pct).join(sizes, "run_id")
    grouped = per_run.groupBy("batch_size").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.sum("events_processed").cast("bigint").alias("events_processed"),
        F.sum("total_time_sec").alias("total_time_sec"),
    )
    medians = exact_percentiles(per_run, ["batch_size"], "p50_ms", {"median_p50_ms": 0.5})
    return grouped.join(medians, "batch_size", "left").select(
        "batch_size", "runs", "events_processed", "total_time_sec",
        F.try_divide(F.col("events_processed").cast("double"), F.col("total_time_sec")).alias(
            "throughput_eps"
        ),
        "median_p50_ms",
    )


# -- replication ---------------------------------------------------------------------


def replication_lag(samples: DataFrame) -> DataFrame:
    """Per slot, bytes between the source log head and the confirmed position at the
    latest sample (ties by greater head position)."""
    cur = hex_pair_to_long("current_wal_lsn")
    conf = hex_pair_to_long("confirmed_flush_lsn")
    rows = samples.select("slot_name", "sampled_at", "active", cur.alias("current_lsn"), conf.alias("confirmed_lsn"))
    latest = rows.groupBy("slot_name").agg(
        F.max_by(
            F.struct("sampled_at", "active", "current_lsn", "confirmed_lsn"),
            F.struct("sampled_at", "current_lsn"),
        ).alias("_w")
    )
    return latest.select(
        "slot_name", "_w.sampled_at", "_w.active", "_w.current_lsn", "_w.confirmed_lsn",
        (F.col("_w.current_lsn") - F.col("_w.confirmed_lsn")).alias("lag_bytes"),
    )


def lag_time_series(samples: DataFrame) -> DataFrame:
    """Greatest lag in bytes per slot and UTC hour; NULL while no position was confirmed."""
    lag = hex_pair_to_long("current_wal_lsn") - hex_pair_to_long("confirmed_flush_lsn")
    hour = F.date_trunc("hour", "sampled_at").alias("hour")
    return samples.groupBy("slot_name", hour).agg(F.max(lag).alias("max_lag_bytes"))


def replication_progress(samples: DataFrame) -> DataFrame:
    """Flag each sample whose confirmed position moved since the slot's previous sample."""
    rows = samples.distinct().select(
        "slot_name", "sampled_at", hex_pair_to_long("confirmed_flush_lsn").alias("confirmed_lsn")
    )
    prev = with_neighbours(rows, ["slot_name"], ["sampled_at"], ["confirmed_lsn"])
    moved = F.col("prev_confirmed_lsn").isNotNull() & ~F.col("confirmed_lsn").eqNullSafe(
        F.col("prev_confirmed_lsn")
    )
    return prev.select(
        "slot_name", "sampled_at", "confirmed_lsn",
        F.when(F.col("_is_first"), F.lit(False)).otherwise(moved).alias("advanced"),
    )


def replication_stall_spans(samples: DataFrame) -> DataFrame:
    """Maximal runs of two or more consecutive samples with the same non-null confirmed
    position, with their length and worst lag. A null position ends a run.

    Gaps and islands: a sample's rank within its slot minus its rank within
    (slot, position) is constant along a run of one position. Both ranks come
    from distributed sorts, so a busy slot is not handled by one task.
    """
    rows = samples.distinct().select(
        "slot_name", "sampled_at",
        hex_pair_to_long("current_wal_lsn").alias("current_lsn"),
        hex_pair_to_long("confirmed_flush_lsn").alias("confirmed_lsn"),
    )
    by_slot = with_global_rank(rows, [F.col("slot_name"), F.col("sampled_at")], "_r1")
    by_pos = with_global_rank(
        by_slot.where(F.col("confirmed_lsn").isNotNull()),
        [F.col("slot_name"), F.col("confirmed_lsn"), F.col("sampled_at")],
        "_r2",
    )
    # Null samples are counted in _r1 but not in _r2, so they also split islands.
    islands = by_pos.withColumn("_island", F.col("_r1") - F.col("_r2"))
    spans = islands.groupBy("slot_name", "confirmed_lsn", "_island").agg(
        F.min("sampled_at").alias("stall_start"),
        F.max("sampled_at").alias("stall_end"),
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.max(F.col("current_lsn") - F.col("confirmed_lsn")).alias("max_lag_bytes"),
    )
    return spans.where(F.col("samples") >= 2).select(
        "slot_name", "stall_start", "stall_end", "samples", "confirmed_lsn", "max_lag_bytes"
    )


def replication_latency(changelogs: DataFrame) -> DataFrame:
    """Per entity, delay from source commit (source ``ts_ms``) to changelog write.

    ``changelogs`` has ``entity``, ``source`` (JSON text) and ``ingested_at``.
    Rows whose source has no numeric ``ts_ms`` are left out.
    """
    src_ts = F.try_variant_get(F.try_parse_json(F.col("source")), "$.ts_ms", "double")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("source")), "$.ts_ms", "variant"))
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    delay = (F.unix_micros("ingested_at") / F.lit(1000.0)) - src_ts
    rows = changelogs.select("entity", F.when(numeric, delay).alias("delay_ms")).where(
        F.col("delay_ms").isNotNull()
    )
    stats = rows.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.max("delay_ms").alias("max_ms"),
        (F.count_if(F.col("delay_ms") < 1000) / F.count(F.lit(1))).alias("sub_second_share"),
    )
    pct = exact_percentiles(rows, ["entity"], "delay_ms", PERCENTILES)
    return stats.join(pct, "entity", "left").select(
        "entity", "events", *PERCENTILES, "max_ms", "sub_second_share"
    )


# -- changelog health --------------------------------------------------------------------


def redelivery_report(changelogs: DataFrame) -> DataFrame:
    """Duplicate deliveries per entity; a change is (key, op, cdc_lsn, ts_ms), never event_id."""
    per_change = changelogs.groupBy("entity", "key", "op", "cdc_lsn", "ts_ms").agg(
        F.count(F.lit(1)).alias("_n")
    )
    changes = per_change.groupBy("entity").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_changes"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("redelivered_changes"),
    )
    ids = changelogs.groupBy("entity").agg(F.count_distinct("event_id").cast("bigint").alias("distinct_event_ids"))
    return changes.join(ids, "entity").select(
        "entity", "rows", "distinct_changes", "redelivered_changes",
        (F.col("rows") - F.col("distinct_changes")).alias("extra_rows"),
        "distinct_event_ids",
    )


def change_rate_by_hour(changelogs: DataFrame) -> DataFrame:
    """Changelog rows per entity, UTC hour of ingestion and operation."""
    return changelogs.groupBy(
        "entity", F.date_trunc("hour", F.col("ingested_at")).alias("hour"), "op"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def source_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, range and missing offsets."""
    rows = messages.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("offset").cast("bigint").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    ).withColumn(
        "missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    )


def busiest_keys(accepted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most changed keys per entity (ties by key in byte order).

    Catalyst keeps only the top rows per entity in each task before the
    shuffle (a partial window group limit), so only a handful of rows per
    task move.
    """
    from pyspark.sql import Window

    counts = accepted.groupBy("entity", "key").agg(F.count(F.lit(1)).cast("bigint").alias("changes"))
    w = Window.partitionBy("entity").orderBy(F.desc("changes"), F.asc("key"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("entity", F.col("rank").cast("int"), "key", "changes")
    )
