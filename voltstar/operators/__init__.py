"""Generic DataFrame operators, configured by column names and rule sets."""

from voltstar.operators.impute import approx_medians, exact_medians, fill_missing, impute_median
from voltstar.operators.joins import broadcast_if_small, lookup_key
from voltstar.operators.keys import (
    assign_surrogate_keys,
    first_per_key,
    insert_if_absent,
    latest_per_key,
    max_key,
)
from voltstar.operators.quality import (
    anomaly_counts,
    check_foreign_keys,
    check_row_constraints,
    check_unique,
    clip_ranges,
    conform_types,
    drop_unkeyed,
    select_fact_columns,
    unkeyed,
)

__all__ = [
    "anomaly_counts",
    "approx_medians",
    "assign_surrogate_keys",
    "broadcast_if_small",
    "check_foreign_keys",
    "check_row_constraints",
    "check_unique",
    "clip_ranges",
    "conform_types",
    "drop_unkeyed",
    "exact_medians",
    "fill_missing",
    "first_per_key",
    "impute_median",
    "insert_if_absent",
    "latest_per_key",
    "lookup_key",
    "max_key",
    "select_fact_columns",
    "unkeyed",
]
