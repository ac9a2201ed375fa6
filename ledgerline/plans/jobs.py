"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the folder
holds ``change_messages``, ``order_changes``, ``stock_changes``,
``quarantine_log``, ``slot_samples`` and ``event_timings`` as Parquet.
Jobs that write tables (changelog appends, quarantine, state) write them
under a fresh folder inside the cluster's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES, INVENTORY, ORDERS, Entity
from ledgerline.operators import changelog as CL
from ledgerline.operators import monitoring as MON
from ledgerline.operators import quarantine as Q
from ledgerline.operators import replay as RP
from ledgerline.operators import reports as R
from ledgerline.operators import state as S
from ledgerline.operators import validation as V
from ledgerline.plans.pipeline import ingest_batch, ingest_classified
from ledgerline.session import configure_session, work_root
from ledgerline.sources import tables as TB
from ledgerline.sources.lakehouse import Lakehouse, clock_literal, empty_frame, path_exists, read_state_files

# The run clock of these jobs: ingestion time, quarantine time and the
# processing time used where a change event carries no ts_ms. A fixed value
# makes a rerun produce the same rows.
RUN_CLOCK = "2026-04-01 00:00:00"
# Log position used by the point-in-time jobs.
AS_OF_LSN = 2_600_000_000_000
MICROBATCH_ROWS = 10_000


def clock() -> Column:
    return clock_literal(RUN_CLOCK)


# -- shared inputs ------------------------------------------------------------------


def classified(spark: SparkSession, tables_dir: str, last=V.OUTCOME) -> DataFrame:
    """Every topic record with the results of the validation stages up to ``last``."""
    configure_session(spark)
    return V.classify(TB.spread(TB.messages(spark, tables_dir), spark), clock(), last=last)


def changelog(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """The stored changelog of an entity; one that does not exist has no rows."""
    if not path_exists(spark, TB.table_path(tables_dir, TB.CHANGELOG_TABLES[entity.name])):
        return empty_frame(spark, CL.CHANGELOG_SCHEMA)
    return TB.changelog_table(spark, tables_dir, entity.name)


def initial_state(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """State from the stored changelog alone (not written)."""
    return S.state_from_changelog(changelog(spark, tables_dir, entity), entity, clock())


def merged_state(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """State after merging the accepted topic records into the changelog's state (not written)."""
    c = classified(spark, tables_dir)
    return S.merge_changes(
        initial_state(spark, tables_dir, entity), CL.change_rows(c, entity), entity, clock()
    )


def _lake(spark: SparkSession, tables_dir: str, job: str) -> Lakehouse:
    configure_session(spark)
    base = {name: changelog(spark, tables_dir, ent) for name, ent in ENTITIES.items()}
    return Lakehouse(spark, work_root(spark, job), base)


def _upsert_and_store(spark: SparkSession, tables_dir: str, entity: Entity, job: str) -> DataFrame:
    """Store the changelog's state, merge the topic records into it, read back."""
    lake = _lake(spark, tables_dir, job)
    lake.write_state(entity.name, initial_state(spark, tables_dir, entity))
    lake.merge_state(entity.name, CL.change_rows(classified(spark, tables_dir), entity), clock())
    return lake.state(entity.name)


# -- validation stages ------------------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each topic record's value is exactly one strict JSON document."""
    return V.decode_stage(classified(spark, tables_dir, V.DECODE))


def unwrap_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change-event body of each decoded record and whether it is an object."""
    return V.unwrap_stage(classified(spark, tables_dir, V.UNWRAP))


def envelope_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rules (members, op, time, source block, images, log position) per body."""
    return V.envelope_stage(classified(spark, tables_dir, V.ENVELOPE))


def source_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked and defaulted source block values per change event."""
    return V.source_stage(classified(spark, tables_dir, V.SOURCE))


def log_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change event's log position as one 64-bit number, malformed ones flagged."""
    return V.position_stage(classified(spark, tables_dir, V.SOURCE))


def entity_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity each valid envelope routes to, from source table then topic."""
    return V.routing_stage(classified(spark, tables_dir, V.ROUTE))


def row_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row image each routed change carries."""
    return V.image_stage(classified(spark, tables_dir, V.IMAGE))


def order_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order images checked against the order contract, with normalised values."""
    return V.contract_stage(classified(spark, tables_dir, V.CONTRACT), ORDERS)


def inventory_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory images checked against the inventory contract, with normalised stock."""
    return V.contract_stage(classified(spark, tables_dir, V.CONTRACT), INVENTORY)


def delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity key of every delete, and whether it is present."""
    return V.delete_key_stage(classified(spark, tables_dir, V.CONTRACT))


def message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or quarantined, with the first failing check, for every topic record."""
    return V.outcomes(classified(spark, tables_dir))


def ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed, appended, upserted and quarantined counts of one ingestion run."""
    return MON.ingest_counters(classified(spark, tables_dir))


def contract_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations per entity and member."""
    return Q.contract_violation_summary(classified(spark, tables_dir))


# -- changelog records ------------------------------------------------------------------


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog record of every accepted topic record."""
    return CL.audit_records(classified(spark, tables_dir)).drop("entity")


def ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog records stamped with the run's ingestion time and partition date."""
    stamped = CL.stamp_ingestion(CL.audit_records(classified(spark, tables_dir)), clock())
    return stamped.select(
        "event_id", "partition", "offset", "ts_ms", "cdc_lsn", "tx_id",
        "ingested_at", "_ingested_at", "_partition_date",
    )


def change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order change rows from the accepted topic records."""
    rows = CL.change_rows(classified(spark, tables_dir), ORDERS, keep_arrival=False)
    return rows.drop("_is_deleted")


def standardize_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard change rows from the stored orders changelog."""
    return CL.standardize_changes(changelog(spark, tables_dir, ORDERS), ORDERS)


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted changes to each entity's changelog; return the appended rows."""
    lake = _lake(spark, tables_dir, "bronze_append")
    out = empty_frame(spark, CL.CHANGELOG_SCHEMA).select(F.lit("").alias("entity"), *CL.CHANGELOG_COLUMNS)
    with lake.saved(CL.bronze_rows(classified(spark, tables_dir), clock())) as rows:
        for name in ENTITIES:
            part = rows.where(F.col("entity") == name).drop("entity")
            if part.isEmpty():
                continue
            lake.append_changelog(name, part, 0)
            stored = lake.appended_changelog(name)
            out = out.unionByName(stored.select(F.lit(name).alias("entity"), *CL.CHANGELOG_COLUMNS))
    return out


def bronze_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append order changes that carry a new column, ``connector_version``; the
    changelog widens and existing rows read it as null."""
    lake = _lake(spark, tables_dir, "bronze_evolution")
    rows = CL.bronze_rows(
        classified(spark, tables_dir), clock(), {"connector_version": F.col("version")}
    )
    lake.append_changelog(ORDERS.name, rows.where(F.col("entity") == ORDERS.name).drop("entity"), 0)
    return lake.changelog(ORDERS.name)


def changelog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole orders changelog with its declared schema."""
    lake = Lakehouse(spark, work_root(spark, "changelog_scan"), {"orders": changelog(spark, tables_dir, ORDERS)})
    return lake.changelog(ORDERS.name)


# -- state ------------------------------------------------------------------------------


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored change for every order key."""
    return S.latest_per_key(changelog(spark, tables_dir, ORDERS))


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders state from the changelog alone, written as a first load, tombstones kept."""
    lake = _lake(spark, tables_dir, "initial_load")
    lake.write_state(ORDERS.name, initial_state(spark, tables_dir, ORDERS))
    return lake.state(ORDERS.name)


def inventory_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory state from the changelog alone, written as a first load, tombstones kept."""
    lake = _lake(spark, tables_dir, "inventory_initial_load")
    lake.write_state(INVENTORY.name, initial_state(spark, tables_dir, INVENTORY))
    return lake.state(INVENTORY.name)


def ordered_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders state after merging the accepted topic records into storage."""
    return _upsert_and_store(spark, tables_dir, ORDERS, "ordered_upsert")


def inventory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory state after merging the accepted topic records into storage."""
    return _upsert_and_store(spark, tables_dir, INVENTORY, "inventory_upsert")


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one batch merge of the topic records does, per entity."""
    c = classified(spark, tables_dir)
    out = None
    for ent in (ORDERS, INVENTORY):
        s = S.merge_stats(initial_state(spark, tables_dir, ent), CL.change_rows(c, ent), ent)
        out = s if out is None else out.unionByName(s)
    return out


def tombstone_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deleted order: its deletes, current flag and whether it was revived."""
    c = classified(spark, tables_dir)
    cols = [*S.state_columns(ORDERS)]
    stored = CL.standardize_changes(changelog(spark, tables_dir, ORDERS), ORDERS).select(*cols)
    new = CL.change_rows(c, ORDERS).select(*cols)
    return RP.tombstone_lifecycle(stored.unionByName(new), merged_state(spark, tables_dir, ORDERS), ORDERS)


def orphan_delete_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders state built one change at a time, dropping deletes for unknown keys."""
    stored = CL.standardize_changes(changelog(spark, tables_dir, ORDERS), ORDERS)
    new = CL.change_rows(classified(spark, tables_dir), ORDERS)
    return RP.orphan_delete_parity(stored, new, ORDERS, clock())


def state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders state as it stood at a past log position."""
    return S.state_from_changelog(S.as_of(changelog(spark, tables_dir, ORDERS), AS_OF_LSN), ORDERS, clock())


def revenue_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue summary at a past log position."""
    return R.revenue_summary(S.active(state_as_of(spark, tables_dir)))


def state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the topic records to the changelog, rebuild orders state from the whole
    changelog, and replace the stored state with it."""
    lake = _lake(spark, tables_dir, "state_rebuild")
    ingest_batch(lake, TB.messages(spark, tables_dir), 0, clock(), only_entities=(ORDERS.name,))
    rebuilt = S.state_from_changelog(lake.changelog(ORDERS.name, with_arrival=True), ORDERS, clock())
    lake.write_state(ORDERS.name, rebuilt)
    return lake.state(ORDERS.name)


def microbatch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge counts of every fixed-size micro-batch of accepted order changes."""
    return RP.microbatch_replay(
        initial_state(spark, tables_dir, ORDERS),
        CL.change_rows(classified(spark, tables_dir), ORDERS),
        ORDERS,
        MICROBATCH_ROWS,
    )


def _reconcile(source: DataFrame, replica: DataFrame, entity: Entity, compare: list[str], shown: str, names: tuple[str, str]) -> DataFrame:
    key = entity.key

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            key,
            (~F.coalesce(F.col("_is_deleted"), F.lit(False))).alias(f"{tag}_live"),
            *[F.col(c).alias(f"{tag}_{c}") for c in compare],
        )

    j = side(source, "s").join(side(replica, "r"), key, "full")
    s_live = F.coalesce(F.col("s_live"), F.lit(False))
    r_live = F.coalesce(F.col("r_live"), F.lit(False))
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    label = (
        F.when(s_live & ~r_live, F.lit("missing"))
        .when(r_live & ~s_live, F.lit("extra"))
        .when(s_live & r_live & differs, F.lit("different"))
    )
    return j.select(
        key,
        label.alias("label"),
        F.when(s_live, F.col(f"s_{shown}")).alias(names[0]),
        F.when(r_live, F.col(f"r_{shown}")).alias(names[1]),
    ).where(F.col("label").isNotNull())


ORDER_COMPARE = ["customer_id", "product_id", "quantity", "total_price", "status", "created_at", "updated_at"]
INVENTORY_COMPARE = ["warehouse_id", "available_stock", "reserved_stock", "last_restocked_at"]


def reconcile_orders(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Keys whose active order rows differ between a source state and a replica."""
    return _reconcile(source, replica, ORDERS, ORDER_COMPARE, "status", ("source_status", "replica_status"))


def reconcile_inventory(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Skus whose active inventory rows differ between a source state and a replica."""
    return _reconcile(
        source, replica, INVENTORY, INVENTORY_COMPARE, "available_stock",
        ("source_available", "replica_available"),
    )


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders state after ingestion compared with the changelog-only state."""
    return reconcile_orders(merged_state(spark, tables_dir, ORDERS), initial_state(spark, tables_dir, ORDERS))


def inventory_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory state after ingestion compared with the changelog-only state."""
    return reconcile_inventory(
        merged_state(spark, tables_dir, INVENTORY), initial_state(spark, tables_dir, INVENTORY)
    )


def silver_scan(spark: SparkSession, tables_dir: str, include_deleted: bool = False) -> DataFrame:
    """The stored orders state after ingestion: active rows, or all with tombstones."""
    lake = _lake(spark, tables_dir, "silver_scan")
    lake.write_state(ORDERS.name, merged_state(spark, tables_dir, ORDERS))
    return read_state_files(spark, lake.root, ORDERS, include_deleted)


def stale_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted topic records per entity that won in state versus arrived stale."""
    c = classified(spark, tables_dir)
    out = None
    for ent in (ORDERS, INVENTORY):
        r = RP.stale_change_report(CL.change_rows(c, ent), merged_state(spark, tables_dir, ent), ent)
        out = r if out is None else out.unionByName(r)
    return out


# -- reports ------------------------------------------------------------------------------


def low_stock_alerts(spark: SparkSession, tables_dir: str, threshold: int = R.DEFAULT_LOW_STOCK_THRESHOLD) -> DataFrame:
    """Active inventory that needs reordering or is heavily allocated."""
    return R.low_stock_alerts(S.active(merged_state(spark, tables_dir, INVENTORY)), threshold)


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by customer and order status over active orders."""
    return R.revenue_summary(S.active(merged_state(spark, tables_dir, ORDERS)))


def open_order_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stock cannot cover the units that open orders still need, per product."""
    orders, stock = (S.active(merged_state(spark, tables_dir, entity)) for entity in (ORDERS, INVENTORY))
    return R.open_order_coverage(orders, stock)


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders changelog by operation."""
    return R.change_audit(changelog(spark, tables_dir, ORDERS))


def inventory_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory changelog by operation."""
    return R.change_audit(changelog(spark, tables_dir, INVENTORY))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-stock alerts, revenue summary and change audit as one tagged table."""
    return R.executive_summary(
        S.active(merged_state(spark, tables_dir, INVENTORY)),
        S.active(merged_state(spark, tables_dir, ORDERS)),
        changelog(spark, tables_dir, ORDERS),
    )


def layer_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register current state and changelog of both entities as SQL views; report them."""
    stored = {entity: path_exists(spark, TB.table_path(tables_dir, name)) for entity, name in TB.CHANGELOG_TABLES.items()}
    views = {
        "silver_orders": S.active(merged_state(spark, tables_dir, ORDERS)),
        "silver_inventory": S.active(merged_state(spark, tables_dir, INVENTORY)),
        "bronze_orders": changelog(spark, tables_dir, ORDERS) if stored[ORDERS.name] else None,
        "bronze_inventory": changelog(spark, tables_dir, INVENTORY) if stored[INVENTORY.name] else None,
    }
    return register_layer_views(spark, views)


def register_layer_views(spark: SparkSession, views: dict[str, DataFrame | None]) -> DataFrame:
    """Register each available frame under its view name; one row per view with its row count."""
    parts = []
    for name, df in views.items():
        if df is not None:
            df.createOrReplaceTempView(name)
            parts.append(
                spark.sql(
                    f"SELECT '{name}' AS view_name, true AS registered, count(*) AS row_count FROM {name}"
                )
            )
        else:
            parts.append(
                spark.sql(f"SELECT '{name}' AS view_name, false AS registered, CAST(0 AS BIGINT) AS row_count")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- quarantine ------------------------------------------------------------------------------


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected topic record to the quarantine; return the stored rows."""
    lake = _lake(spark, tables_dir, "quarantine_sink")
    lake.write_quarantine(Q.quarantine_records(classified(spark, tables_dir), clock()), 0)
    return lake.quarantine()


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rejects by error type and topic."""
    return Q.quarantine_summary(TB.read_table(spark, tables_dir, "quarantine_log"))


def quarantine_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rejects per UTC day and error type."""
    return Q.quarantine_by_day(TB.read_table(spark, tables_dir, "quarantine_log"))


def quarantine_payload_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rejects by topic, producer and the member names they carry."""
    configure_session(spark)
    return Q.payload_shapes(TB.read_table(spark, tables_dir, "quarantine_log"))


def quarantine_revalidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rejects run through the current checks again."""
    configure_session(spark)
    return Q.revalidate(TB.read_table(spark, tables_dir, "quarantine_log"), clock())


# -- changelog health and activity ---------------------------------------------------------


def _both_changelogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog(spark, tables_dir, ORDERS).withColumn("entity", F.lit("orders")).unionByName(
        changelog(spark, tables_dir, INVENTORY).withColumn("entity", F.lit("inventory"))
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate deliveries in both changelogs."""
    return MON.redelivery_report(_both_changelogs(spark, tables_dir))


def change_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows per entity, UTC hour and operation."""
    return MON.change_rate_by_hour(_both_changelogs(spark, tables_dir))


def replication_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from source commit to changelog write, per entity."""
    return MON.replication_latency(_both_changelogs(spark, tables_dir))


def busiest_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most changed keys per entity among accepted topic records."""
    c = classified(spark, tables_dir)
    acc = c.where(F.col("status") == V.ACCEPTED).select(F.col("out_entity").alias("entity"), "key")
    return MON.busiest_keys(acc)


def source_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets read per topic partition: count, range and gaps."""
    return MON.source_offsets(TB.messages(spark, tables_dir))


# -- timings and replication ------------------------------------------------------------------


def latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and throughput of successful events per ingestion run, exact percentiles."""
    return MON.latency_profile(TB.read_table(spark, tables_dir, "event_timings"))


def latency_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency profile per run with approximate percentiles."""
    return MON.latency_profile_approx(TB.read_table(spark, tables_dir, "event_timings"))


def throughput_by_batch_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion runs compared by batch size."""
    return MON.throughput_by_batch_size(TB.read_table(spark, tables_dir, "event_timings"))


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes between source head and confirmed position per replication slot."""
    return MON.replication_lag(TB.read_table(spark, tables_dir, "slot_samples"))


def lag_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest replication lag per slot and hour, to chart replication health."""
    return MON.lag_time_series(TB.read_table(spark, tables_dir, "slot_samples"))


def replication_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot samples whose confirmed position moved."""
    return MON.replication_progress(TB.read_table(spark, tables_dir, "slot_samples"))


def replication_stall_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a slot's confirmed position did not move."""
    return MON.replication_stall_spans(TB.read_table(spark, tables_dir, "slot_samples"))


# -- batch ingestion ------------------------------------------------------------------------------


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded replay of all topic records into changelogs, quarantine and state;
    returns every record's outcome."""
    lake = _lake(spark, tables_dir, "batch_ingest")
    c = classified(spark, tables_dir).checkpoint()
    ingest_classified(lake, c, 0, clock())
    return V.outcomes(c)
