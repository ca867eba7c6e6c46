"""Jobs and reports for the incident warehouse and lakehouse.

Each module implements its logic as DataFrame transformations. Entry points taking ``(spark, data_dir)`` run them on a
:class:`~tierhouse.sources.snapshots.Snapshot`; those that write tables use the given ``database``, or a scratch
database by default. Each companion ``_sql`` module computes the same results in DuckDB SQL, as a reference
implementation for the tests.
"""
