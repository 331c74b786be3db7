"""Column expressions for comparing one cell of the left table with one cell of the right.

Every comparison in the library goes through these helpers so that all operators agree on
what "equal" means:

* top-level strings lose leading and trailing U+0020 spaces before comparing (tabs, NBSP,
  letter case and Unicode form still count);
* NULL equals only NULL, and ``''`` is not NULL;
* numbers, dates and timestamps compare by value under Spark's own coercion, so NaN equals
  NaN, -0.0 equals 0.0, 1.0 equals 1.00 and a date equals the timestamp at its midnight;
* arrays and structs compare whole, element by element and field by position; strings nested
  inside them are not trimmed.

All helpers return built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAME = "SAME"
DIFF = "DIFF"
# the characters with Unicode's White_Space property
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_STRING_TYPES = tuple(
    t for t in (T.StringType, getattr(T, "CharType", None), getattr(T, "VarcharType", None)) if t
)


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str, df: DataFrame | None = None) -> Column:
    """Reference a column by its exact name, bound to ``df`` when given."""
    return df[quote(name)] if df is not None else F.col(quote(name))


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, _STRING_TYPES)


def is_comparable(dtype: T.DataType) -> bool:
    """False for maps and variants at any nesting depth: Spark cannot test them for equality."""
    if isinstance(dtype, T.MapType) or type(dtype).__name__ == "VariantType":
        return False
    if isinstance(dtype, T.ArrayType):
        return is_comparable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(is_comparable(f.dataType) for f in dtype.fields)
    return True


def normalize(c: Column, dtype: T.DataType) -> Column:
    """Trim U+0020 from both ends of a top-level string; leave every other type unchanged."""
    return F.trim(c) if is_string(dtype) else c


def same(left: Column, right: Column, left_type: T.DataType, right_type: T.DataType) -> Column:
    """Null-safe equality of two cells after normalisation; never NULL."""
    return normalize(left, left_type).eqNullSafe(normalize(right, right_type))


def verdict(left: Column, right: Column, left_type: T.DataType, right_type: T.DataType) -> Column:
    """``'SAME'`` when both cells are NULL or equal after normalisation, else ``'DIFF'``."""
    return F.when(same(left, right, left_type, right_type), F.lit(SAME)).otherwise(F.lit(DIFF))


def render(c: Column) -> Column:
    """A raw value as Spark renders it as text; NULL stays NULL. Never used for verdicts."""
    return c.cast("string")


def holds_float(dtype: T.DataType) -> bool:
    """Whether values of the type can hold -0.0, which equals 0.0 but reads differently."""
    if isinstance(dtype, T.ArrayType):
        return holds_float(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(holds_float(f.dataType) for f in dtype.fields)
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def distinct_rows(df: DataFrame, count: str) -> DataFrame:
    """Rows of ``df`` that read alike, once each, and how often they occur as ``count``.

    Spark groups -0.0 with 0.0 and keeps either, so floating-point columns group by their text.
    """
    floats = {f.name for f in df.schema.fields if holds_float(f.dataType)}
    keys = [render(col(n)).alias(f"_text_{n}") if n in floats else col(n) for n in df.columns]
    raw = [F.first(col(n)).alias(n) for n in df.columns if n in floats]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), *raw).select(*map(col, df.columns), count)


def null_places(c: Column, dtype: T.DataType) -> Column:
    """Where a cell holds NULLs, at any depth, as a value whose hash tells the places apart."""
    if isinstance(dtype, T.ArrayType):
        inside = F.transform(c, lambda e: null_places(e, dtype.elementType))
        return F.struct(c.isNull().alias("n"), F.coalesce(F.size(c), F.lit(-1)).alias("s"), inside.alias("e"))
    if isinstance(dtype, T.StructType):
        fields = [null_places(c.getField(f.name), f.dataType).alias(f"f{i}") for i, f in enumerate(dtype.fields)]
        return F.struct(c.isNull().alias("n"), *fields)
    return c.isNull()


def row_hash(cells: list[Column], types: list[T.DataType], seed: int) -> Column:
    """64-bit hash of a row in which NULL positions count.

    Spark's hash skips NULL arguments, so ``(NULL, 1)`` and ``(1, NULL)`` would collide; an
    explicit null flag per cell, and per element and field in nested cells, keeps them apart. ``seed`` selects an independent hash
    function. Callers cast cells to a shared type first, since int and bigint hash differently.
    Spark hashes -0.0 like 0.0 and every NaN alike, matching the equality above.
    """
    parts: list[Column] = [F.lit(seed)]
    for c, dtype in zip(cells, types):
        parts.extend([c, null_places(c, dtype)])
    return F.xxhash64(*parts)


def hash_limbs(h: Column, prefix: str) -> list[Column]:
    """Split a 64-bit hash into four unsigned 16-bit limbs.

    Summing limbs instead of the hash itself keeps multiset checksums exact integer sums that
    cannot overflow below 2^47 rows, even with ANSI arithmetic on.
    """
    return [
        F.shiftrightunsigned(h, 16 * i).bitwiseAND(F.lit(0xFFFF)).alias(f"{prefix}{i}")
        for i in range(4)
    ]
