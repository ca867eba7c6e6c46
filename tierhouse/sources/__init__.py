"""Readers for relational databases, document collections, CSV and JSON files, and Parquet snapshots."""
