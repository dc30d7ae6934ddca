"""Incremental updates to stored tables from files and change feeds. Every job is safe to interrupt and rerun."""
