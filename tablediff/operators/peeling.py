"""One-sided rows of two nearly equal tables, without moving the rows that both have.

Each row is added to three cells of a small table of sums, left rows counting for and right rows against. Rows
that both tables hold equally often cancel out, whichever tasks read them. What is left belongs to the differing
rows alone, and as long as they are few they can be read off: a cell with a single row names it, and taking that row
out of its other cells uncovers the next.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import hash_limbs, row_hash
from tablediff.operators import setdiff
from tablediff.plans.align import Alignment

SEED = 29
PLACES = 3  # cells per row, one in each third of the table
_SHIFT, _MASK = 21, (1 << 21) - 1


def _cells(h: int, third: int) -> list[int]:
    """The cells of a row hash, given as an unsigned integer."""
    return [i * third + ((h >> _SHIFT * i) & _MASK) % third for i in range(PLACES)]


def _cell_columns(h: Column, third: int) -> Column:
    places = [F.shiftrightunsigned(h, _SHIFT * i).bitwiseAND(F.lit(_MASK)) % third + i * third for i in range(PLACES)]
    return F.array(*places)


def _hash(al: Alignment, cells: list[Column]) -> Column:
    return row_hash(cells, [p.common_type for p in al.columns], SEED)


def cell_sums(al: Alignment, third: int) -> dict[int, tuple[int, int, int]]:
    """Per cell that doesn't cancel out: its number of rows, and the sums of their hashes and of the hashes' checksums.

    At most one row per cell reaches the driver, and each task sends no more than that.
    """
    sides = [
        df.select(F.lit(sign).alias("sign"), _hash(al, cells).alias("h"))
        for df, cells, sign in ((al.left, al.left_cols(True, True), 1), (al.right, al.right_cols(True, True), -1))
    ]
    check = F.crc32(F.col("h").cast("string").cast("binary"))
    parts = [*hash_limbs(F.col("h"), "h"), *hash_limbs(check, "c")[:2]]
    rows = sides[0].union(sides[1]).select("sign", *parts, F.explode(_cell_columns(F.col("h"), third)).alias("cell"))
    names = [f"h{i}" for i in range(4)] + ["c0", "c1"]
    sums = rows.groupBy("cell").agg(F.sum("sign").alias("n"), *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in names])
    left = sums.where(" OR ".join(f"{c} <> 0" for c in ("n", *names)))
    whole = lambda row, name, limbs: sum(row[f"{name}{i}"] << 16 * i for i in range(limbs))
    return {r["cell"]: (r["n"], whole(r, "h", 4), whole(r, "c", 2)) for r in left.collect()}


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def peel(sums: Mapping[int, tuple[int, int, int]], third: int) -> list[int] | None:
    """The hashes of all rows left in the cells, or None if they are too many to tell apart."""
    sums, found = dict(sums), []
    work = list(sums)
    while work:
        at = work.pop()
        n, h, check = sums.get(at, (0, 0, 0))
        if not n or h % n or not 0 <= (row := h // n) < 1 << 64:
            continue
        sign = crc32(str(_signed(row)).encode())
        if check != n * sign or at not in _cells(row, third):
            continue
        found.append(_signed(row))
        for cell in _cells(row, third):
            a, b, c = sums.get(cell, (0, 0, 0))
            sums[cell] = (a - n, b - n * row, c - n * sign)
            if sums[cell] == (0, 0, 0):
                del sums[cell]
            else:
                work.append(cell)
    return None if sums else found


def sparse_table_diff(al: Alignment, capacity: int = 50_000, **kw) -> DataFrame:
    """:func:`setdiff.table_diff` for tables that differ in at most about ``capacity`` rows.

    The first pass moves only sums, of a size set by ``capacity``. The second reads the tables again, keeps the rows whose
    hashes the sums gave away and compares these as usual; equal tables need no second pass. Rows held a different
    number of times count towards ``capacity``, but are no difference. With more differences the
    whole tables are compared, so the result is always that of the table diff. ``kw`` goes to it.

    A difference is missed only if a left and a right row that differ share a 64-bit hash.
    """
    third = capacity // 2 + 32
    found = peel(cell_sums(al, third), third)
    if found is None:
        return setdiff.table_diff(al, **kw)
    hashes = F.broadcast(al.left.sparkSession.createDataFrame([(h,) for h in found], "_hash bigint"))
    # exploded, since Spark's planner takes very long over what a plain alias of so many columns implies for them
    few = lambda df, cells: df.select("*", F.explode(F.array(_hash(al, cells))).alias("_hash")).join(hashes, "_hash", "left_semi").drop("_hash")
    kept = dataclasses.replace(al, left=few(al.left, al.left_cols(True, True)), right=few(al.right, al.right_cols(True, True)))
    return setdiff.table_diff(kept, **kw)
