"""ledgerline: change-data-capture analytics on Apache Spark.

Reads database change events (batch or stream), validates them against
declared entity contracts, quarantines bad messages, keeps an append-only
changelog per entity and maintains current-state tables that stay correct
when changes arrive late, twice or out of order. Reports run over those
tables with DataFrames and Spark SQL only.
"""

from ledgerline.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
