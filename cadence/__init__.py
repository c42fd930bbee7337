"""cadence: Spark jobs for a music-streaming service's activity log and song catalog.

The package builds the service's analytical tables from raw inputs (a song
catalog, activity logs as typed records, JSON text lines and CSV rows, and a
listing of input files) in five layouts:

* ``relational`` - a keyed star schema loaded by ordered upserts,
* ``lookup``     - denormalised tables keyed for three point lookups,
* ``warehouse``  - staged inputs loaded into a star schema by insert-select,
* ``lake``       - a star schema written as partitioned Parquet datasets,
* ``hourly``     - an hourly refresh with staging, loading and quality checks,

plus reports over the log, data-quality checks, incremental and backfill loads.
All work is expressed with the DataFrame / Spark SQL / Structured Streaming APIs.
"""

__all__ = ["session"]
