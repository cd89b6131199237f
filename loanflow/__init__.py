"""IFRS 9 loan-book reconciliation on Spark: from monthly snapshots to a movement ledger."""

__version__ = "0.1.0"
