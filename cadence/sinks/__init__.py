"""Writers at the edges of the jobs: Parquet datasets, partitioned and bucketed tables, quoted CSV, JDBC,
and the table DDL that creates or resets a namespace."""
