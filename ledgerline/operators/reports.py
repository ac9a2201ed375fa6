"""Gold reports over current state and changelog.

Each report is a ``DataFrame -> DataFrame`` function, lazily planned by
Catalyst; aggregations run partially before their shuffle. Money is summed
in whole cents so totals and rounded means are exact and reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import cents_to_amount, large_amount, mean_cents_half_up, to_cents

DEFAULT_LOW_STOCK_THRESHOLD = 500
# Net free stock below this is heavily allocated, whatever the threshold.
HIGH_ALLOCATION_NET = 100

CRITICAL_REORDER = "CRITICAL_REORDER"
WARNING_HIGH_ALLOCATION = "WARNING_HIGH_ALLOCATION"

# Orders in these states are still to ship.
OPEN_STATUSES = ("PENDING", "PROCESSING", "CONFIRMED")

# Names of change operations, by op code.
OPERATION_NAMES = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT_READ"}


def low_stock_alerts(
    active_inventory: DataFrame, threshold: int = DEFAULT_LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Inventory rows that need reordering or are heavily allocated, most constrained first.

    ``CRITICAL_REORDER`` when available stock is below ``threshold``, else
    ``WARNING_HIGH_ALLOCATION`` when net free stock is below 100; healthy rows
    are left out.
    """
    net = (F.col("available_stock") - F.col("reserved_stock")).cast("bigint")
    status = F.when(F.col("available_stock") < threshold, F.lit(CRITICAL_REORDER)).when(
        F.col("net_free_stock") < HIGH_ALLOCATION_NET, F.lit(WARNING_HIGH_ALLOCATION)
    )
    return (
        active_inventory.select(
            "sku", "warehouse_id", "available_stock", "reserved_stock",
            net.alias("net_free_stock"), "last_restocked_at",
        )
        .withColumn("stock_status", status)
        .where(F.col("stock_status").isNotNull())
        .select(
            "sku", "warehouse_id", "available_stock", "reserved_stock",
            "net_free_stock", "stock_status", "last_restocked_at",
        )
        .orderBy(F.asc_nulls_last("net_free_stock"), F.asc_nulls_last("sku"))
    )


def revenue_summary(active_orders: DataFrame) -> DataFrame:
    """Revenue by customer and order status: orders, units, total and mean order value.

    Prices are rounded to the cent and summed as whole cents; the mean is
    rounded half up to the cent. Cancelled orders are included.
    """
    cents = to_cents(F.col("total_price"))
    grouped = active_orders.groupBy("customer_id", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_ordered"),
        F.sum(cents).alias("_cents"),
        F.count("total_price").alias("_n"),
        F.sum(large_amount(F.col("total_price"))).alias("_large"),
    )
    # Beside a price without cents, cents no longer matter.
    total = cents_to_amount(F.col("_cents")) + F.col("_large")
    return grouped.select(
        "customer_id", "status", "total_orders", "total_units_ordered",
        F.coalesce(total, cents_to_amount(F.col("_cents"))).alias("total_revenue_eur"),
        F.coalesce(total / F.col("_n"), mean_cents_half_up(F.col("_cents"), F.col("_n"))).alias("avg_order_value_eur"),
    ).orderBy(
        F.desc_nulls_last("total_revenue_eur"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("status"),
    )


def operation_name(op):
    name = F.lit("UNKNOWN")
    for code, label in reversed(list(OPERATION_NAMES.items())):
        name = F.when(op == code, F.lit(label)).otherwise(name)
    return name


def change_audit(changelog: DataFrame) -> DataFrame:
    """Changelog rows by operation: label, count, first and latest ingestion time.

    Redeliveries are counted; a null op forms its own group labelled UNKNOWN.
    """
    op_col = "op" if "op" in changelog.columns else "_cdc_op"
    time_col = "ingested_at" if "ingested_at" in changelog.columns else "_ingested_at"
    return (
        changelog.groupBy(F.col(op_col).alias("operation_type"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("event_count"),
            F.min(time_col).alias("first_seen_at"),
            F.max(time_col).alias("latest_seen_at"),
        )
        .select(
            "operation_type",
            operation_name(F.col("operation_type")).alias("operation_name"),
            "event_count", "first_seen_at", "latest_seen_at",
        )
        .orderBy(F.desc("event_count"), F.asc_nulls_last("operation_type"))
    )


def report_rows_as_json(report: DataFrame, section: str) -> DataFrame:
    """One ``(section, row_json)`` row per report row; nulls kept, times in ISO-8601 UTC."""
    return report.select(
        F.lit(section).alias("section"),
        F.to_json(
            F.struct(*[F.col(c) for c in report.columns]),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ).alias("row_json"),
    )


def executive_summary(
    active_inventory: DataFrame,
    active_orders: DataFrame,
    orders_changelog: DataFrame,
    threshold: int = DEFAULT_LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """The three reports as one table of ``(section, row_json)``."""
    return (
        report_rows_as_json(low_stock_alerts(active_inventory, threshold), "low_stock_alerts")
        .unionByName(report_rows_as_json(revenue_summary(active_orders), "revenue_summary"))
        .unionByName(report_rows_as_json(change_audit(orders_changelog), "cdc_audit"))
    )


def open_order_coverage(active_orders: DataFrame, active_inventory: DataFrame) -> DataFrame:
    """Units on open orders against available stock, per ordered product.

    ``available_stock`` is null for a product without a stock row. Reserved
    stock is not deducted, since it may be held for these same orders. Orders
    are summed per product before they meet the stock, so a product with
    most of all orders sends one row per task.
    """
    zero = F.lit(0).cast("bigint")
    demand = (
        active_orders.where(F.col("status").isin(*OPEN_STATUSES) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("open_orders"),
            F.sum(F.coalesce(F.col("quantity"), zero)).cast("bigint").alias("open_units"),
        )
    )
    stock = active_inventory.select(F.col("sku").alias("product_id"), F.col("available_stock").cast("bigint"))
    short = F.greatest(F.col("open_units") - F.coalesce(F.col("available_stock"), zero), zero)
    return demand.join(stock, "product_id", "left").select(
        "product_id", "open_orders", "open_units", "available_stock", short.alias("short_units")
    )
