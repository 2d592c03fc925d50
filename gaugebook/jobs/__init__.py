"""Batch jobs that modify a warehouse: staging, loads, KPI refreshes and maintenance."""
