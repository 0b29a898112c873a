"""Batch jobs that write tables: extract, refresh, incremental merges and the KPI catalog."""
