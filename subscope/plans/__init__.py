"""Physical layout jobs: bucketing, month partitions, clustering, compaction
and file inventories.  They replace secondary indexes with layouts that
Spark's planner and Parquet reader exploit: bucketed joins without an
exchange, partition pruning and row-group skipping."""
