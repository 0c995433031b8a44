"""Readers for the workload's inputs: Parquet tables, CSV file texts, requests, NPZ shards."""
