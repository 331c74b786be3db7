"""Differences inside nested values: which field of a struct, which key of a map, which element of an array.

:func:`differences` walks the type of a column, not its rows, and builds one expression that lists the differing
paths of a pair of cells. Only the alignment of array elements runs in Python, for arrays that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import col, is_comparable
from tablediff.plans.align import common_types, side_fields

CHANGED, REMOVED, ADDED = "CHANGED", "REMOVED", "ADDED"
DIFFERENCES = "array<struct<path: string, change: string, val_1: string, val_2: string>>"


def holds_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(holds_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, T.MapType)


def plain(c: Column, dtype: T.DataType) -> Column:
    """``c`` with its maps as arrays of entries that can be compared and grouped by.

    A repeated key keeps its first place and its last value.
    """
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(c)

        def last(key: Column) -> Column:
            value = F.element_at(F.filter(entries, lambda e: e["key"] == key), -1)["value"]
            return F.struct(key.alias("key"), plain(value, dtype.valueType).alias("value"))

        return F.transform(F.array_distinct(F.map_keys(c)), last)
    if isinstance(dtype, T.StructType) and holds_map(dtype):
        fields = [plain(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return c


def text(c: Column, dtype: T.DataType) -> Column:
    """A plain value as Spark renders the original one."""
    if not holds_map(dtype):
        return c.cast("string")
    known = lambda part, kind: F.coalesce(text(part, kind), F.lit("null"))
    if isinstance(dtype, T.MapType):
        parts = F.transform(c, lambda e: F.concat(e["key"].cast("string"), F.lit(" -> "), known(e["value"], dtype.valueType)))
        return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))
    parts = [known(c.getField(f.name), f.dataType) for f in dtype.fields]
    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")))


def unaligned(left: Sequence[int], right: Sequence[int]) -> tuple[list[int], list[int]]:
    """Positions on each side that are not in the longest common subsequence.

    Of several longest ones, that with the smallest left positions counts, then that with the smallest right
    positions. Needs memory for the product of both lengths, less what both have in common at the start.
    """
    start = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    a, b = np.array(left[start:], dtype=np.int64), np.array(right[start:], dtype=np.int64)
    # best[i, j]: the most elements that a[i:] and b[j:] have in common
    best = np.zeros((len(a) + 1, len(b) + 1), dtype=np.int32)
    for i in range(len(a) - 1, -1, -1):
        here = np.maximum(best[i + 1, :-1], (b == a[i]) * (best[i + 1, 1:] + 1))
        best[i, :-1] = np.maximum.accumulate(here[::-1])[::-1]
    removed, added, j = [], [], 0
    for i in range(len(a)):
        same = np.flatnonzero(b[j:] == a[i])
        if len(same) and best[i + 1, j + same[0] + 1] + 1 == best[i, j]:
            added += range(start + j, start + j + int(same[0]))
            j += int(same[0]) + 1
        else:
            removed.append(start + i)
    return removed, added + list(range(start + j, start + len(b)))


_PLACES = T.ArrayType(T.IntegerType())


@F.udf(T.StructType([T.StructField("removed", _PLACES), T.StructField("added", _PLACES)]), useArrow=True)
def _unaligned(left: Sequence[int] | None, right: Sequence[int] | None) -> tuple[list[int], list[int]]:
    return unaligned(left, right) if left is not None and right is not None else ([], [])


def _one(path: Column, change: str, left: Column, right: Column) -> Column:
    fields = F.struct(path.alias("path"), F.lit(change).alias("change"), left.alias("val_1"), right.alias("val_2"))
    return F.array(fields).cast(DIFFERENCES)


def differences(path: Column, left: Column, right: Column, dtype: T.DataType, in_map: bool = False) -> Column:
    """Array of ``(path, change, val_1, val_2)``: where two :func:`plain` values of a type differ.

    Struct fields and map values are walked down to the differing part. Array elements are aligned and those
    without a partner listed by their position on their own side; an array inside a map compares whole. A nested value that is NULL
    on one side only is one difference. Nested text is not trimmed.
    """
    none = F.array().cast(DIFFERENCES)
    absent = F.lit(None).cast("string")
    nested = isinstance(dtype, (T.StructType, T.MapType)) or (isinstance(dtype, T.ArrayType) and not in_map)
    if not nested:
        return F.when(left.eqNullSafe(right), none).otherwise(_one(path, CHANGED, text(left, dtype), text(right, dtype)))
    if isinstance(dtype, T.StructType):
        parts = [
            differences(F.concat(path, F.lit(f".{f.name}")), left.getField(f.name), right.getField(f.name), f.dataType, in_map)
            for f in dtype.fields
        ]
        inside = F.concat(*parts)
    elif isinstance(dtype, T.MapType):
        keys = F.array_union(F.transform(left, lambda e: e["key"]), F.transform(right, lambda e: e["key"]))

        def entry(key: Column) -> Column:
            place = F.concat(path, F.lit("["), key.cast("string"), F.lit("]"))
            a, b = (F.filter(side, lambda e: e["key"] == key) for side in (left, right))
            a_value, b_value = F.get(a, F.lit(0))["value"], F.get(b, F.lit(0))["value"]
            return (
                F.when(F.size(b) == 0, _one(place, REMOVED, text(a_value, dtype.valueType), absent))
                .when(F.size(a) == 0, _one(place, ADDED, absent, text(b_value, dtype.valueType)))
                .otherwise(differences(place, a_value, b_value, dtype.valueType, in_map=True))
            )

        inside = F.flatten(F.transform(keys, entry))
    else:
        everything = F.concat(left, right)
        # elements by the place where each first stands, so that any type can be aligned
        codes = [F.transform(side, lambda e: F.coalesce(F.array_position(everything, e), F.lit(0))) for side in (left, right)]
        alone = _unaligned(*[F.when(~left.eqNullSafe(right), c) for c in codes])

        def element(side: Column, change: str):
            def at(i: Column) -> Column:
                value = F.get(side, i).cast("string")
                both = (value, absent) if change == REMOVED else (absent, value)
                return _one(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")), change, *both)

            return at

        inside = F.concat(
            F.flatten(F.transform(alone["removed"], element(left, REMOVED))), F.flatten(F.transform(alone["added"], element(right, ADDED)))
        )
    return (
        F.when(left.isNull() & right.isNull(), none)
        .when(right.isNull(), _one(path, REMOVED, text(left, dtype), absent))
        .when(left.isNull(), _one(path, ADDED, absent, text(right, dtype)))
        .otherwise(inside)
    )


def nested_differences(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per difference inside ``columns`` of rows with equal, non-NULL ``keys``, equal rows once.

    Result: the left keys, ``path``, ``change`` (``CHANGED``, ``REMOVED`` or ``ADDED``), ``val_1`` and ``val_2``. Names match
    ignoring case. Copies of a row are compared once, and only pairs that differ are looked into.
    """
    lf, rf = side_fields(left, None, "left"), side_fields(right, None, "right")
    names = [n.upper() for n in (*keys, *columns)]
    for n in names:
        if n not in lf or n not in rf:
            raise ValueError(f"column {n} is missing on the {'left' if n not in lf else 'right'} side")
    types = common_types(left, right, [(lf[n], rf[n]) for n in names])
    for n, dtype in zip(names[len(keys) :], types[len(keys) :]):
        if isinstance(dtype, T.ArrayType) and not is_comparable(dtype):
            raise ValueError(f"column {n} holds maps in an array, which cannot be compared")

    def side(df: DataFrame, fields: dict, mark: str) -> DataFrame:
        cells = [col(fields[n].physical, df) for n in names]
        own = [c if i < len(keys) else plain(c.cast(t), t) for i, (c, t) in enumerate(zip(cells, types))]
        return df.select(*[c.alias(f"{mark}{i}") for i, c in enumerate(own)]).distinct()

    both = lambda i: (F.col(f"l{i}"), F.col(f"r{i}"))
    matched = reduce(Column.__and__, [both(i)[0] == both(i)[1] for i in range(len(keys))])
    places = range(len(keys), len(names))
    unequal = reduce(Column.__or__, [~both(i)[0].eqNullSafe(both(i)[1]) for i in places])
    pairs = side(left, lf, "l").join(side(right, rf, "r"), matched).where(unequal)
    found = F.concat(*[differences(F.lit(lf[names[i]].common), *both(i), types[i]) for i in places])
    own_keys = [F.col(f"l{i}").alias(lf[n].common) for i, n in enumerate(names[: len(keys)])]
    return pairs.select(*own_keys, F.inline(found)).distinct()
