"""Wallet clustering and classification with Spark ML. Training data stays on the executors."""
