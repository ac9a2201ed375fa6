"""Session settings the library relies on, and where jobs keep their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs. JSON documents may repeat a member name; the
# last value wins, as in common JSON readers. Times are reported in UTC.
# The jobs join on entity keys, never on partition columns, and the small
# side of a merge join is already a checked broadcast, so dynamic partition
# pruning and injected runtime filters cannot help; their analysis of the
# wide validation plan would cost minutes of planning per join.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators depend on (idempotent)."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the cluster's shared checkpoint folder.

    Jobs that write changelogs, quarantine and state need a durable place
    every executor can reach. That place is the folder the cluster names in
    ``spark.checkpoint.dir``, else Spark's warehouse folder; the library never
    picks a machine-local temporary folder itself.
    """
    base = checkpoint_dir(spark)
    if not base:
        # Spark keeps managed tables in the warehouse folder, which a cluster
        # also places on shared storage.
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"
