"""The table diff that moves only sums: equal to the plain one, whatever the number of differences."""

from __future__ import annotations

import random

import pytest

from oracle import assert_same_rows
from tablediff.migration import policy, policy_sql
from tablediff.operators import peeling, setdiff
from tablediff.plans.align import align


@pytest.fixture
def tables(spark):
    rng = random.Random(8)
    schema = "id int, name string, amount double"
    rows = [(i, rng.choice(["a", " a", "b", None]), rng.choice([0.0, -0.0, float("nan"), None, 1.5])) for i in range(2000)]
    rows += rows[:40] * 3  # repeated on one side only
    changed = [(i, "changed", a) if i % 50 == 0 else (i, n and n + " ", a) for i, n, a in rows if i % 70]
    return spark.createDataFrame(rows, schema).repartition(5), spark.createDataFrame(changed + [(None, None, None)] * 2, schema)


@pytest.mark.parametrize("capacity,sparse", [(400, True), (10, False)])
def test_equals_the_table_diff(tables, monkeypatch, capacity, sparse):
    al = align(*tables)
    want = sorted(map(str, setdiff.table_diff(al, sort=False).collect()))
    third = capacity // 2 + 32
    assert (peeling.peel(peeling.cell_sums(al, third), third) is not None) == sparse
    assert sorted(map(str, peeling.sparse_table_diff(al, capacity, sort=False).collect())) == want and want


def test_equal_tables_leave_no_sums(tables):
    left, _ = tables
    assert peeling.cell_sums(align(left, left.repartition(3)), 100) == {}
    assert peeling.sparse_table_diff(align(left, left)).isEmpty()
    assert peeling.sparse_table_diff(align(left.limit(0), left.limit(0))).isEmpty()


def test_sums_grow_with_the_differences(tables):
    left, right = tables
    few = left.unionByName(right.where("name = 'changed'").limit(2))
    assert len(peeling.cell_sums(align(left, few), 10_000)) == 2 * peeling.PLACES


def test_policy_tables(spark, small):
    assert_same_rows(policy.sparse_table_diff(spark, small), policy_sql.POLICY_ONE_SIDED_ROWS, small)
