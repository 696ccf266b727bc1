"""Multi-ledger double-entry bookkeeping on Apache Spark."""

__version__ = "0.1.0"
