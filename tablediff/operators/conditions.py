"""Conditions that explain mismatches: combinations of attribute values under which a column differs unusually often."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# attribute name and value, by name order of the search
Condition = tuple[tuple[int, str | None], ...]


def frequent_conditions(
    pairs: DataFrame, attributes: Sequence[str], counts: Sequence[str], weight: str, least: int, one_in: int
) -> dict[Condition, tuple[int, dict[str, int]]]:
    """Per condition its pairs and, per column of ``counts`` where it is frequent, its mismatches.

    ``pairs`` has text columns ``attributes``, and in ``counts`` how many of its ``weight`` pairs mismatch. A condition is frequent
    in a column if it holds ``least`` of its mismatches and one in ``one_in``. Then so is each condition within it.
    So the search goes level by level and only extends what is frequent. For each combination of attributes, at most
    ``one_in`` conditions per column are frequent. That bounds what reaches the driver, whatever the data.
    """
    sums = [F.sum(c).alias(c) for c in (weight, *counts)]
    base = pairs.groupBy(*attributes).agg(*sums).checkpoint()
    total = base.agg(*sums).first()
    if not total[weight]:
        return {}
    enough = {c: max(least, -(-total[c] // one_in)) for c in counts}
    found: dict[Condition, tuple[int, dict[str, int]]] = {(): (total[weight], {c: total[c] for c in counts if total[c] >= enough[c]})}
    sets: list[tuple[int, ...]] = [()]
    for size in range(1, len(attributes) + 1):
        known = set(sets)
        sets = [s for s in combinations(range(len(attributes)), size) if all(part in known for part in combinations(s, size - 1))]
        if not sets:
            break
        kinds = [F.struct(F.lit(n).alias("n"), F.array(*[F.col(attributes[i]) for i in s]).alias("v")) for n, s in enumerate(sets)]
        split = base.select(F.explode(F.array(*kinds)).alias("kind"), weight, *counts)
        frequent = split.groupBy("kind").agg(*sums).where(" OR ".join(f"{c} >= {enough[c]}" for c in counts))
        kept = set()
        for row in frequent.collect():
            s = sets[row["kind"]["n"]]
            kept.add(s)
            found[tuple(zip(s, row["kind"]["v"]))] = (row[weight], {c: row[c] for c in counts if row[c] >= enough[c]})
        sets = sorted(kept)
    return found


def telling_conditions(
    pairs: DataFrame, attributes: Mapping[str, Column], mismatches: Mapping[str, Column], weight: str,
    least: int = 5, one_in: int = 10, factor: int = 2,
) -> DataFrame:
    """Conditions under which a column mismatches at least ``factor`` times as often as under any part of them.

    Only conditions that hold at least ``least`` of the column's mismatches and one in ``one_in`` count. ``pairs`` are record pairs that stand for ``weight`` pairs each, ``attributes`` what conditions are made of and
    ``mismatches`` tells per column whether the pair differs in it. Result: ``COL_NM``, ``condition_columns``, ``condition_values`` (as text,
    NULL is a value), ``pairs`` that meet the condition, ``diff_cells`` and ``rate``.
    """
    names, columns = list(attributes), list(mismatches)
    counts = {f"d{i}": c for i, c in enumerate(columns)}
    flat = pairs.select(
        *[c.cast("string").alias(f"a{i}") for i, c in enumerate(attributes.values())],
        *[F.when(c, F.col(weight)).otherwise(0).alias(d) for d, c in zip(counts, mismatches.values())],
        F.col(weight).alias("w"),
    )
    found = frequent_conditions(flat, [f"a{i}" for i in range(len(names))], list(counts), "w", least, one_in)
    rows = []
    for condition, (met, cells) in found.items():
        parts = [found[p] for size in range(len(condition)) for p in combinations(condition, size)]
        for d, n in cells.items():
            # rates compared as whole numbers: n / met >= factor * part / its pairs
            if condition and all(n * all_met >= factor * some[d] * met for all_met, some in parts):
                rows.append((counts[d], [names[i] for i, _ in condition], [v for _, v in condition], met, n, n / met))
    schema = "COL_NM string, condition_columns array<string>, condition_values array<string>, pairs bigint, diff_cells bigint, rate double"
    return pairs.sparkSession.createDataFrame(rows, schema)
