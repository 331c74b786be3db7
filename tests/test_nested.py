"""Differences inside structs, maps and arrays, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tablediff.migration.claims import claim_nested_diff
from tablediff.operators.nested import nested_differences, unaligned


def longest_common(a, b):
    """Left and right positions of the longest common subsequence, the smallest positions first."""
    for n in range(min(len(a), len(b)), -1, -1):
        found = [(x, y) for x in combinations(range(len(a)), n) for y in combinations(range(len(b)), n) if [a[i] for i in x] == [b[j] for j in y]]
        if found:
            return min(found)


def test_alignment_equals_trying_all_subsequences():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (rng.choices("abc", k=rng.randint(0, 6)) for _ in range(2))
        x, y = longest_common(a, b)
        codes = [[ord(c) for c in s] for s in (a, b)]
        assert unaligned(*codes) == ([i for i in range(len(a)) if i not in x], [j for j in range(len(b)) if j not in y]), (a, b)


def shown(value):
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{k} -> {shown(v)}" for k, v in value.items()) + "}"
    if isinstance(value, tuple):
        return "{" + ", ".join(map(shown, value)) + "}"
    return "[" + ", ".join(map(shown, value)) + "]" if isinstance(value, list) else str(value)


def expected(name, a, b, fields=()):
    if a is None or b is None:
        return set() if a == b else {(name, "REMOVED", shown(a), None) if b is None else (name, "ADDED", None, shown(b))}
    if isinstance(a, tuple):
        return {(f"{name}.{f}", "CHANGED", x, y) for f, x, y in zip(fields, a, b) if x != y}
    if isinstance(a, dict):
        out = {(f"{name}[{k}]", "CHANGED", a[k], b[k]) for k in a.keys() & b.keys() if a[k] != b[k]}
        return out | {(f"{name}[{k}]", "REMOVED", a[k], None) for k in a.keys() - b.keys()} | {(f"{name}[{k}]", "ADDED", None, b[k]) for k in b.keys() - a.keys()}
    x, y = longest_common(a, b)
    return {(f"{name}[{i}]", "REMOVED", v, None) for i, v in enumerate(a) if i not in x} | {(f"{name}[{j}]", "ADDED", None, v) for j, v in enumerate(b) if j not in y}


def claim_rows(rng, n):
    value = lambda: rng.choice(["a", "b", " a", None])
    maybe = lambda v: None if rng.random() < 0.1 else v
    rows = [
        (rng.choice([*range(n // 2), None]), 1, maybe((value(), value(), "x")), maybe([value() for _ in range(rng.randint(0, 4))]), maybe({k: value() for k in sorted(rng.sample("pqr", rng.randint(0, 3)))}))
        for _ in range(n)
    ]
    return rows + rows[:9]


def test_claims_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    schema = "claim_id bigint, line_no int, claimant struct<street: string, city: string, postcode: string>, coverage_codes array<string>, attributes map<string, string>"
    left, right = claim_rows(rng, 300), claim_rows(rng, 300)
    spark.createDataFrame(left, schema).write.parquet(f"{tmp_path}/claim_src.parquet")
    renamed = spark.createDataFrame(right, schema).toDF("Claim_Id", "Line_No", "Claimant", "Coverage_Codes", "Attributes")
    renamed.write.parquet(f"{tmp_path}/claim_tgt.parquet")
    want = {
        (a[0], a[1], *d)
        for a in left for b in right if a[0] == b[0] and a[0] is not None
        for d in expected("claimant", a[2], b[2], ("street", "city", "postcode")) | expected("coverage_codes", a[3], b[3]) | expected("attributes", a[4], b[4])
    }
    got = [tuple(r) for r in claim_nested_diff(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_a_repeated_key_counts_once(spark):
    table = lambda entries: spark.sql(f"SELECT 1 AS k, {entries} AS m")
    # map_from_entries refuses repeated keys, files may hold them
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    left, right = table("map('a', 1, 'b', 2, 'a', 3)"), table("map('b', 2, 'a', 3)")
    assert nested_differences(left, right, ["k"], ["m"]).isEmpty()
    spark.conf.unset("spark.sql.mapKeyDedupPolicy")


def test_deeper_nesting(spark):
    table = lambda street, size: spark.sql(
        f"SELECT 1 AS k, named_struct('home', named_struct('street', '{street}'), 'sizes', map('s', named_struct('w', {size}, 'all', array({size})))) AS v"
    )
    got = nested_differences(table("x", 1), table("y", 2), ["K"], ["V"]).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("v.home.street", "CHANGED", "x", "y"), ("v.sizes[s].w", "CHANGED", "1", "2"), ("v.sizes[s].all", "CHANGED", "[1]", "[2]"),
    }
    with pytest.raises(ValueError, match="maps in an array"):
        nested_differences(*[spark.sql("SELECT 1 AS k, array(map(1, 2)) AS v")] * 2, ["k"], ["v"])
    with pytest.raises(ValueError, match="missing on the right side"):
        nested_differences(table("x", 1), spark.sql("SELECT 1 AS k"), ["k"], ["v"])
