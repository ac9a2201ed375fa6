"""Jobs over the history of orders and stock: versions, stages, lost changes, daily merges.

Each takes ``(spark, tables_dir)`` like the jobs in ``ledgerline.plans.jobs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES, INVENTORY, ORDERS
from ledgerline.operators import changelog as CL
from ledgerline.operators import erasure as E
from ledgerline.operators import history as H
from ledgerline.operators import state as S
from ledgerline.operators import validation as V
from ledgerline.plans import jobs
from ledgerline.session import work_root
from ledgerline.sources.lakehouse import Lakehouse
from ledgerline.sources.tables import read_table

# What a before image must agree on with an earlier after image.
ORDER_STATE = ["customer_id", "product_id", "quantity", "total_price", "status"]
# Log positions that ``state_diff_between_positions`` compares.
DIFF_LSNS = (1_300_000_000_000, 2_600_000_000_000)
# Log position at which the snapshot of ``snapshot_resync`` was taken.
SNAPSHOT_LSN = 20_000_000_000_000
ERASED_CUSTOMER = "CUST-00000042"


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order, the log positions between which it was valid, and what changed."""
    new = CL.change_rows(jobs.classified(spark, tables_dir), ORDERS)
    return H.versions(jobs.standardize_changes(spark, tables_dir), new, ORDERS)


def order_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders stay in each status before the next, from their full history."""
    return H.stage_times(order_history(spark, tables_dir), ORDERS.key, "status")


def unrecorded_order_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose before images show a state the changelog never recorded."""
    new = CL.bronze_rows(jobs.classified(spark, tables_dir), jobs.clock())
    new = new.where(F.col("entity") == ORDERS.name).select(*CL.CHANGELOG_COLUMNS)
    return H.unrecorded_states(jobs.changelog(spark, tables_dir, ORDERS).unionByName(new), ORDERS, ORDER_STATE, "status")


def daily_state_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic records day by day into the stored state, and show which day last changed each key.

    A merge writes only that day's winners, stamped with the day. Rows that no merge has
    replaced keep the empty stamp of the first load.
    """
    # Rows are sorted by day to be stored; with all that validation finds out they would take many times the memory.
    accepted = jobs.classified(spark, tables_dir).where(F.col("status") == V.ACCEPTED)
    changes = accepted.select(
        F.to_date("broker_ts").alias("day"), *CL.change_inputs(ENTITIES.values()), F.lit(None).cast("string").alias("value")
    )
    lake = Lakehouse(spark, work_root(spark, "daily_state_upkeep"))
    never = F.lit(None).cast("timestamp")
    for entity in ENTITIES.values():
        stored = jobs.changelog(spark, tables_dir, entity)
        lake.write_state(entity.name, S.state_from_changelog(stored, entity, never))
    with lake.saved(changes, "day") as rows:
        # As many rows as days.
        for day in sorted(r["day"] for r in rows.select("day").distinct().collect()):
            for entity in ENTITIES.values():
                changes = CL.change_rows(rows.where(F.col("day") == F.lit(day)), entity)
                lake.merge_state(entity.name, changes, F.lit(day).cast("timestamp"))
    out = None
    for entity in ENTITIES.values():
        lake.remove_replaced(entity.name)
        part = lake.state(entity.name).select(
            F.lit(entity.name).alias("entity"), F.col(entity.key).alias("key"), "_cdc_op", "_lsn", "_is_deleted",
            F.to_date("_last_synced_at").alias("last_merged_on"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def state_diff_between_positions(spark: SparkSession, tables_dir: str, lsns: tuple[int, int] = DIFF_LSNS) -> DataFrame:
    """Orders whose current state differs between two log positions, with what changed."""
    return H.state_differences(jobs.changelog(spark, tables_dir, ORDERS), ORDERS, *lsns, "status")


def warehouse_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skus, available and reserved units per warehouse at the end of each UTC day, late changes included."""
    stored = CL.standardize_changes(jobs.changelog(spark, tables_dir, INVENTORY), INVENTORY)
    totals = {
        "available_units": F.col("available_stock"),
        "reserved_units": F.col("reserved_stock"),
        "empty_skus": F.when(F.col("available_stock") == 0, 1),
    }
    new = CL.change_rows(jobs.classified(spark, tables_dir), INVENTORY)
    return H.daily_totals(stored, new, INVENTORY, "warehouse_id", totals).withColumnRenamed("rows", "skus")


def snapshot_resync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored orders state from a fresh snapshot after changes were lost.

    The orders that are live once all topic records are merged stand in for the source's snapshot.
    """
    lake = Lakehouse(spark, work_root(spark, "snapshot_resync"))
    lake.write_state(ORDERS.name, jobs.initial_state(spark, tables_dir, ORDERS))
    snapshot = S.active(jobs.merged_state(spark, tables_dir, ORDERS)).select(*ORDERS.member_names)
    lake.write_state(ORDERS.name, S.resync(lake.state(ORDERS.name), snapshot, ORDERS, SNAPSHOT_LSN, jobs.clock()))
    return lake.state(ORDERS.name).drop("ts_ms", "_last_synced_at")


def customer_erasure(spark: SparkSession, tables_dir: str, customer_id: str = ERASED_CUSTOMER) -> DataFrame:
    """Erase a customer's orders from changelog, state and quarantine, and report rows per store and day."""
    lake = Lakehouse(spark, work_root(spark, "customer_erasure"))
    lake.append_changelog(ORDERS.name, jobs.changelog(spark, tables_dir, ORDERS), 0)
    lake.write_state(ORDERS.name, jobs.initial_state(spark, tables_dir, ORDERS))
    lake.write_quarantine(read_table(spark, tables_dir, "quarantine_log"), 0)
    return erase_customer(lake, customer_id)


def erase_customer(lake: Lakehouse, customer_id: str) -> DataFrame:
    """Remove all that a lake's tables hold about a customer; a second run finds nothing to erase."""
    with lake.saved(E.keys_of(lake.changelog(ORDERS.name), "customer_id", customer_id)) as keys:
        # The changelog comes last: until it is done, a run that failed can find the same keys again.
        stores = {
            "quarantine": lake.erase_quarantine(E.marker(keys, "key", "raw_payload", customer_id)),
            "state": lake.erase_state(ORDERS.name, E.marker(keys, ORDERS.key)),
            "changelog": lake.erase_changelog(ORDERS.name, E.marker(keys, "key")),
        }
    return reduce(DataFrame.unionByName, (days.select(F.lit(name).alias("store"), "*") for name, days in stores.items()))
