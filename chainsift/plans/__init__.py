"""Batch jobs that apply operators to warehouse tables. Each is safe to interrupt and rerun."""
