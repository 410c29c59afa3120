"""Wallet analytics for Ethereum-style chains, on Apache Spark."""

__version__ = "0.1.0"
