"""tablediff: reconcile two tables with Spark.

Align two tables' columns despite differences in case, order and naming; find rows present
on one side only; compare records cell by cell, for one key or for whole tables, in a
side-by-side or one-row-per-column layout; and summarise where they differ. Comparisons are
null-safe, ignore surrounding spaces in strings, and return lazy DataFrames built from
Spark's built-in expressions.
"""

from tablediff.api import (
    value_mapping,
    same_rows,
    reconciliation_summary,
    null_breakdown,
    key_presence,
    key_overlap,
    key_mismatch_summary,
    duplicate_keys,
    differing_keys,
    aligned,
    column_drift,
    column_mismatch_counts,
    diff_count,
    key_filter,
    keyed_diff_long,
    keyed_diff_wide,
    left_only,
    record_diff_long,
    record_diff_wide,
    right_only,
    row_multiplicity_diff,
    save_record_diff,
    side_tag,
    snapshots,
    source_row_counts,
    table_diff,
    type_drift,
    union_of_differences,
    unsupported_columns,
)

__all__ = [
    "value_mapping",
    "same_rows",
    "reconciliation_summary",
    "null_breakdown",
    "key_presence",
    "key_overlap",
    "key_mismatch_summary",
    "duplicate_keys",
    "differing_keys",
    "aligned",
    "column_drift",
    "column_mismatch_counts",
    "diff_count",
    "key_filter",
    "keyed_diff_long",
    "keyed_diff_wide",
    "left_only",
    "record_diff_long",
    "record_diff_wide",
    "right_only",
    "row_multiplicity_diff",
    "save_record_diff",
    "side_tag",
    "snapshots",
    "source_row_counts",
    "table_diff",
    "type_drift",
    "union_of_differences",
    "unsupported_columns",
]
