"""Generic DataFrame operators; column names are arguments, not assumptions."""

from switchyard.operators.constraints import (
    foreign_key_orphans,
    key_duplicates,
    null_counts,
    predicate_failures,
    width_overruns,
)
from switchyard.operators.lookup import latest_per_key, lookup_with_status
from switchyard.operators.ranking import rank_within
from switchyard.operators.reconcile import reconcile
from switchyard.operators.rolling import (
    calendar_window_mean,
    calendar_window_mean_dense,
    row_window_mean,
    row_window_span,
)
from switchyard.operators.versions import latest_version, ordered_versions

__all__ = [
    "calendar_window_mean",
    "calendar_window_mean_dense",
    "foreign_key_orphans",
    "key_duplicates",
    "latest_per_key",
    "latest_version",
    "lookup_with_status",
    "null_counts",
    "ordered_versions",
    "predicate_failures",
    "rank_within",
    "reconcile",
    "row_window_mean",
    "row_window_span",
    "width_overruns",
]
