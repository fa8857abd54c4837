"""DataFrame -> DataFrame building blocks for incremental tables."""

from tablesync.operators.batches import (
    batch_stats,
    latest_batch,
    latest_batch_by_group,
    latest_batch_per_feed,
    max_of,
    prune_old_batches,
    prune_old_batches_per_feed,
    second_latest_batch,
)
from tablesync.operators.chain import follow_chain
from tablesync.operators.merge import (
    add_column,
    delete_missing,
    merge_upsert,
    mirror_actions,
    mirror_sync,
    prune_history,
    reconcile_soft_deletes,
    retention_floor,
    retype_column,
)
from tablesync.operators.versions import latest_per_key, latest_value_per_key

__all__ = [
    "add_column",
    "batch_stats",
    "delete_missing",
    "follow_chain",
    "latest_batch",
    "latest_batch_by_group",
    "latest_batch_per_feed",
    "latest_per_key",
    "latest_value_per_key",
    "max_of",
    "merge_upsert",
    "mirror_actions",
    "mirror_sync",
    "prune_history",
    "prune_old_batches",
    "prune_old_batches_per_feed",
    "reconcile_soft_deletes",
    "retention_floor",
    "retype_column",
    "second_latest_batch",
]
