"""Synthetic data generation, validated ledger writes and ledger analytics on Apache Spark."""

__version__ = "0.1.0"
