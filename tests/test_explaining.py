"""Tolerances, conditions behind mismatches and histories, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablediff.migration import explanations, policy, policy_sql
from tablediff.operators.conditions import telling_conditions
from tablediff.operators.history import differing_periods
from tablediff.operators.tolerance import tolerant_table_diff
from tablediff.plans.align import align


def test_tolerance_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    cents = lambda: Decimal(rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 100, -1, -2])).scaleb(-2)
    doubles = [0.0, -0.0, 1.0, 1.01, 1.02, 1.5, float("nan"), float("inf"), 1e300, None, 5e15, 5e15 + 1]
    rows = lambda n: [(rng.choice([1, 2, None]), rng.choice([cents(), cents(), None]), rng.choice(doubles)) for _ in range(n)]
    left, right = rows(60), rows(60)
    al = align(*[spark.createDataFrame(r + r[:5], "a int, amount decimal(18,2), sum double") for r in (left, right)])

    def near(a, b):
        if a is None or b is None:
            return a is b
        return a == b or a != a and b != b or abs(a - b) <= type(a)("0.01" if isinstance(a, Decimal) else 0.01)

    def alone(own, others):
        return {str(r).replace("-0.0)", "0.0)") for r in own if not any(r[0] == o[0] and near(r[1], o[1]) and near(r[2], o[2]) for o in others)}

    got = tolerant_table_diff(al, {"AMOUNT": 0.01, "sum": 0.01}).collect()
    for side, want in (("left", alone(left, right)), ("right", alone(right, left))):
        found = [str(tuple(r)[1:]).replace("-0.0)", "0.0)") for r in got if r.src == side]
        assert len(found) == len(set(found)) and set(found) == want and want


def test_without_tolerance_it_is_the_table_diff(spark, small):
    al = align(*[spark.read.parquet(f"{small}/{t}.parquet") for t in ("policy_src", "policy_tgt")], ignore_columns=policy.IGNORED)
    plain = {str(r) for r in policy.table_diff(spark, small).collect()}
    kw = {"labels": policy.SIDE_LABELS, "order_columns": ["id_policy_version"]}
    assert {str(r) for r in tolerant_table_diff(al, {"premium": 0}, **kw).collect()} == plain
    tolerant = {str(r) for r in policy.tolerant_table_diff(spark, small).collect()}
    assert tolerant < plain
    with pytest.raises(ValueError, match="no compared column NONE"):
        tolerant_table_diff(al, {"none": 1})


def test_tolerant_policy_diff_matches_sql(spark, small):
    assert_same_rows(policy.tolerant_table_diff(spark, small), policy_sql.POLICY_ONE_SIDED_ROWS_TOLERANT, small)


def test_conditions_equal_trying_all(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        a, b, c = rng.choice("xyz"), rng.choice(["1", "2", None]), rng.choice("pq")
        wrong = rng.random() < (0.9 if (a, b) == ("x", None) else 0.6 if c == "p" and a == "y" else 0.05)
        rows.append((a, b, c, wrong, rng.random() < 0.002, rng.randint(1, 3)))
    pairs = spark.createDataFrame(rows, "a string, b string, c string, wrong boolean, rare boolean, w int")
    got = telling_conditions(pairs, {n: F.col(n) for n in "abc"}, {"WRONG": F.col("wrong"), "RARE": F.col("rare")}, "w").collect()
    want = set()
    for i, column in ((3, "WRONG"), (4, "RARE")):
        def counts(condition):
            met = [r for r in rows if all(r[k] == v for k, v in condition)]
            return sum(r[5] for r in met), sum(r[5] for r in met if r[i])
        total = counts(())[1]
        for size in (1, 2, 3):
            for places in combinations(range(3), size):
                for values in {tuple(r[p] for p in places) for r in rows}:
                    condition = tuple(zip(places, values))
                    met, wrong = counts(condition)
                    parts = [counts(p) for n in range(size) for p in combinations(condition, n)]
                    if wrong >= 5 and 10 * wrong >= total and all(wrong * m >= 2 * d * met for m, d in parts):
                        want.add((column, tuple("abc"[p] for p in places), values, met, wrong, wrong / met))
    assert {(r[0], tuple(r[1]), tuple(r[2]), *r[3:]) for r in got} == want
    assert ("WRONG", ("a", "b"), ("x", None)) in {w[:3] for w in want}


def test_a_planted_fault_comes_out(spark, small):
    got = explanations.mismatch_conditions(spark, small).collect()
    assert all(r.diff_cells >= 5 and r.rate <= 1 for r in got) and got


def test_histories_equal_comparing_every_day(spark):
    rng = random.Random(9)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)

    def version():
        start = rng.choice([*range(40), None])
        end = None if start is None or rng.random() < 0.05 else start + rng.randint(-2, 15)
        return rng.choice([1, 2, 3, None]), start, end, rng.choice([1, 2, 3, None]), rng.choice(["a", "b", None])

    sides = [[version() for _ in range(40)] for _ in range(2)]
    schema = "k bigint, start date, end date, o int, v string"
    frames = [
        spark.createDataFrame([(k, s and day(s) if s else s if s is None else day(0), None if e is None else day(e), o, v) for k, s, e, o, v in rows], schema)
        .select("k", "start", "end", F.struct("o").alias("order"), F.struct("v").alias("values"))
        for rows in sides
    ]
    low = lambda x: (x is not None, x or 0) if not isinstance(x, str) else (True, x)
    rank = lambda r: (low(r[3]), (r[4] is not None, r[4] or ""))
    want = []
    for k in (1, 2, 3):
        run = None
        for d in range(-5, 70):
            valid = [[r for r in rows if r[0] == k and r[1] is not None and r[2] is not None and r[1] <= d <= r[2]] for rows in sides]
            both = tuple(max(v, key=rank)[4] for v in valid) if all(valid) else None
            if run and both != run[2]:
                want.append((k, day(run[0]), day(run[1]), *run[2]))
                run = None
            if both and both[0] != both[1]:
                run = (run[0] if run else d, d, both)
    assert sorted(map(tuple, differing_periods(*frames, "k").collect()), key=str) == sorted(want, key=str) and want


def test_policy_histories_match_sql(spark, small):
    assert assert_same_rows(explanations.contract_history_diff(spark, small), policy_sql.POLICY_HISTORY_DIFFERENCES, small)
