"""tablesync: incremental ingestion and table reconciliation on Spark DataFrames.

Loads file drops in batch or as streams, flattens nested HR and fleet records,
selects the latest load batch or the latest version of each key, keeps
current-state tables in step (upserts, soft and hard deletes, snapshot
replacement), audits loads and plans the changes a downstream directory needs.

Subpackages:
  functions  - Column expressions (JSON references, time text, keys)
  operators  - DataFrame -> DataFrame building blocks (latest batch, latest per
               key, merge, mirror, prune, chunking, linked-page ordering)
  sources    - file and table readers and writers
  plans      - the end-to-end jobs, each as a DataFrame function plus a
               table-level entry point taking (spark, root)
  streaming  - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
