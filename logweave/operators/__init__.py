"""DataFrame -> DataFrame building blocks over keyed logs.

Scans and codecs live in ``logweave.sources``; the jobs that combine these
steps live in ``logweave.plans`` and ``logweave.streaming``.
"""

from logweave.operators.aggregates import (
    aggregate_by_key,
    count_by_key,
    filter_valid,
    key_by,
    order_revenue,
    reduce_by_key,
)
from logweave.operators.asof import asof_lookup, broadcast_if_small, fits_broadcast
from logweave.operators.changelog import (
    distinct_records,
    effective_versions,
    latest_per_key,
    snapshot_asof,
    table_snapshot,
    version_history,
)
from logweave.operators.generate import generate_records
from logweave.operators.maintenance import log_compact, log_retain, retention_cutoff
from logweave.operators.offsets import (
    commit_resets,
    committed_offsets,
    consumer_lag,
    partition_bounds,
    replay_starts,
)
from logweave.operators.ordered import running_max, running_sum, sequence_numbers, session_starts
from logweave.operators.partitioning import (
    key_partition_spread,
    partition_assign,
    partition_skew,
    resize_moves,
)
from logweave.operators.streams import (
    dedupe_deliveries,
    stream_observe,
    stream_running_total,
    window_hopping,
    window_session,
    window_tumbling,
)

__all__ = [
    "aggregate_by_key",
    "count_by_key",
    "filter_valid",
    "key_by",
    "order_revenue",
    "reduce_by_key",
    "asof_lookup",
    "broadcast_if_small",
    "fits_broadcast",
    "distinct_records",
    "effective_versions",
    "latest_per_key",
    "snapshot_asof",
    "table_snapshot",
    "version_history",
    "generate_records",
    "log_compact",
    "log_retain",
    "retention_cutoff",
    "commit_resets",
    "committed_offsets",
    "consumer_lag",
    "partition_bounds",
    "replay_starts",
    "running_max",
    "running_sum",
    "sequence_numbers",
    "session_starts",
    "key_partition_spread",
    "partition_assign",
    "partition_skew",
    "resize_moves",
    "dedupe_deliveries",
    "stream_observe",
    "stream_running_total",
    "window_hopping",
    "window_session",
    "window_tumbling",
]
