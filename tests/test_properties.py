"""Laws of the comparison on generated tables, and a table several hundred columns wide."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import tablediff as td

SCHEMA = "k int, s string, d double, n bigint"

values = st.tuples(
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["a", " a", "a ", "A", "", "a\t", "b"])),
    st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan")])),
    st.one_of(st.none(), st.integers(-2, 2)),
)
tables = st.lists(values, max_size=12)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _set(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "NaN"
        if isinstance(v, float) and v == 0:
            return 0.0
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@FAST
@given(rows=tables)
def test_a_table_has_no_diff_against_itself(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert td.table_diff(df, df).count() == 0


@FAST
@given(a=tables, b=tables)
def test_swapping_sides_swaps_only_the_tags(spark, a, b):
    left, right = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    ab = td.table_diff(left, right, sort=False)
    ba = td.table_diff(right, left, sort=False).withColumn(
        "src", F.when(F.col("src") == "left", "right").otherwise("left")
    )
    assert _set(ab) == _set(ba)


@FAST
@given(a=tables, b=tables)
def test_diff_is_both_one_sided_sets(spark, a, b):
    left, right = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    diff = td.table_diff(left, right, sort=False)
    assert _set(diff.where("src = 'left'").drop("src")) == _set(td.left_only(left, right))
    assert _set(diff.where("src = 'right'").drop("src")) == _set(td.right_only(left, right))


@FAST
@given(a=tables, b=tables)
def test_wide_and_long_verdicts_agree(spark, a, b):
    left, right = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    wide = td.keyed_diff_wide(left, right, ["k"]).collect()
    long = td.keyed_diff_long(left, right, ["k"]).collect()
    from_wide = sorted((r["k"], c, r[f"{c}_cmp"]) for r in wide for c in ("D", "K", "N", "S"))
    assert from_wide == sorted((r["k"], r["COL_NM"], r["COMP"]) for r in long)


@FAST
@given(rows=tables, pad=st.integers(1, 3))
def test_padding_never_changes_a_verdict(spark, rows, pad):
    left = spark.createDataFrame(rows, SCHEMA)
    right = left.withColumn("s", F.concat(F.lit(" " * pad), F.col("s"), F.lit(" " * pad)))
    assert td.table_diff(left, right).count() == 0


def test_several_hundred_columns(spark):
    n = 300
    base = spark.range(0, 50).select(
        F.col("id").alias("k"), *[(F.col("id") * i).alias(f"c{i}") for i in range(n)]
    )
    changed = base.withColumn("c7", F.when(F.col("k") == 3, F.lit(-1)).otherwise(F.col("c7")))
    long = td.keyed_diff_long(base, changed, ["k"], only_diff=True).collect()
    assert [(r["k"], r["COL_NM"]) for r in long] == [(3, "C7")]
    assert td.table_diff(base, changed).count() == 2
    counts = {r["COL_NM"]: r["diff_cells"] for r in td.column_mismatch_counts(base, changed, ["k"]).collect()}
    assert len(counts) == n + 1 and counts["C7"] == 1 and sum(counts.values()) == 1
