"""Every reconciliation job with stated SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest
from tablediff.migration import claims, claims_sql, policy, policy_sql


def test_ordered_jobs_keep_their_order(spark, small):
    rows = policy.ordered_diff(spark, small).collect()
    keys = [(r["premium"] is None, -(r["premium"] or 0), r["id_policy_version"] or -1, r["src"]) for r in rows]
    assert keys == sorted(keys)
    rows = policy.table_diff(spark, small).collect()
    keys = [(r["id_policy_version"] if r["id_policy_version"] is not None else -1, r["src"]) for r in rows]
    assert keys == sorted(keys)


SORTED = [
    (policy.table_diff, policy_sql.POLICY_ONE_SIDED_ROWS, ["id_policy_version", "src"]),
    (policy.table_diff_renamed, policy_sql.POLICY_ONE_SIDED_ROWS_RENAMED, ["id_policy_version", "src"]),
    (policy.output_names, policy_sql.POLICY_ONE_SIDED_ROWS_RELABELLED, ["policy_version_id", "src"]),
    (policy.ordered_diff, policy_sql.POLICY_ONE_SIDED_ROWS_BY_PREMIUM, ["premium", "id_policy_version", "src"]),
    (claims.catalog_table_diff, claims_sql.CLAIM_ONE_SIDED_ROWS_SORTED, ["claim_id", "line_no", "src"]),
]


@pytest.mark.parametrize("job,sql,keys", SORTED, ids=[j.__name__ for j, _, _ in SORTED])
def test_sorted_jobs_order_rows_like_sql(spark, data_root, job, sql, keys):
    from oracle import duckdb_rows, norm

    folder = f"{data_root}/sf0.01"
    got = [tuple(norm(r[k]) for k in keys) for r in job(spark, folder).collect()]
    cols, rows = duckdb_rows(sql, folder)
    idx = [cols.index(k) for k in keys]
    want = [tuple(norm(r[i]) for i in idx) for r in rows]
    assert got == want
