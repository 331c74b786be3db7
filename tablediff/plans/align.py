"""Column alignment: decide, from the two schemas alone, which columns are compared and how.

Alignment runs on the Spark driver over ``StructType`` metadata and never touches rows. It

* applies optional per-side renames (``{original: common}``, originals matched ignoring case),
* matches columns by their upper-cased common name,
* removes ignored names (ignoring case; unknown names have no effect),
* optionally restricts to a caller's ``compare_columns`` list, raising or warning on names that
  are missing on either side,
* validates key columns and rejects maps and variants that would be compared,
* computes the type both sides share for each column, using Spark's own set-operation widening.

The result, :class:`Alignment`, carries everything the operators need to build one projection
per side with positional internal names, so that case differences, dotted names and
self-comparison can never make a reference ambiguous.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import col, is_comparable, normalize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """One column of one side: physical name, name after renaming, and type."""

    physical: str
    common: str
    dtype: T.DataType

    @property
    def upper(self) -> str:
        return self.common.upper()


@dataclass(frozen=True)
class ColumnPair:
    """A column present on both sides under the same upper-cased common name."""

    name: str  # upper-cased common name, the identity of the column
    left: Field
    right: Field
    common_type: T.DataType

    @property
    def out(self) -> str:
        """Output spelling: the left side's common name."""
        return self.left.common


@dataclass
class Alignment:
    """Two inputs and the column pairs, keys and drift found between them."""

    left: DataFrame
    right: DataFrame
    columns: list[ColumnPair]
    keys: list[ColumnPair] = field(default_factory=list)
    left_fields: dict[str, Field] = field(default_factory=dict)
    right_fields: dict[str, Field] = field(default_factory=dict)
    ignored: set[str] = field(default_factory=set)

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.columns]

    def left_cols(self, trim: bool, typed: bool = False) -> list[Column]:
        return [_cell(self.left, p.left, p.common_type, trim, typed) for p in self.columns]

    def right_cols(self, trim: bool, typed: bool = False) -> list[Column]:
        return [_cell(self.right, p.right, p.common_type, trim, typed) for p in self.columns]

    def left_only(self) -> list[str]:
        return sorted(set(self.left_fields) - set(self.right_fields) - self.ignored)

    def right_only(self) -> list[str]:
        return sorted(set(self.right_fields) - set(self.left_fields) - self.ignored)


def _cell(df: DataFrame, f: Field, common: T.DataType, trim: bool, typed: bool) -> Column:
    c = col(f.physical, df)
    if trim:
        c = normalize(c, f.dtype)
    if typed and f.dtype != common:
        c = c.cast(common)
    return c


def side_fields(df: DataFrame, renames: Mapping[str, str] | None, side: str) -> dict[str, Field]:
    lookup = {k.upper(): v for k, v in (renames or {}).items()}
    out: dict[str, Field] = {}
    for sf in df.schema.fields:
        common = lookup.get(sf.name.upper(), sf.name)
        key = common.upper()
        if key in out:
            raise ValueError(
                f"{side} columns {out[key].physical!r} and {sf.name!r} both map to {common!r}"
            )
        out[key] = Field(sf.name, common, sf.dataType)
    return out


def fields_of(df: DataFrame, renames: Mapping[str, str] | None = None) -> dict[str, Field]:
    """The columns of ``df`` keyed by upper-cased common name, after ``renames``."""
    return side_fields(df, renames, "input")


def _upper_list(names: Iterable[str] | None) -> list[str]:
    seen: list[str] = []
    for n in names or ():
        u = n.upper()
        if u not in seen:
            seen.append(u)
    return seen


def common_types(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[Field, Field]]
) -> list[T.DataType]:
    """Types both sides share per column, as Spark's UNION would widen them (analysis only)."""
    if not pairs:
        return []
    lp = left.select(*[col(lf.physical, left).alias(f"c{i}") for i, (lf, _) in enumerate(pairs)])
    rp = right.select(*[col(rf.physical, right).alias(f"c{i}") for i, (_, rf) in enumerate(pairs)])
    try:
        schema = lp.limit(0).union(rp.limit(0)).schema
    except Exception as exc:  # incompatible types: report the column by name
        for lf, rf in pairs:
            if not _compatible(left, right, lf, rf):
                raise ValueError(
                    f"column {lf.upper} cannot be compared: {lf.dtype.simpleString()} "
                    f"against {rf.dtype.simpleString()}"
                ) from exc
        raise
    return [f.dataType for f in schema.fields]


def _compatible(left: DataFrame, right: DataFrame, lf: Field, rf: Field) -> bool:
    try:
        left.select(col(lf.physical, left)).limit(0).union(
            right.select(col(rf.physical, right)).limit(0)
        ).schema
        return True
    except Exception:
        return False


def align(
    left: DataFrame,
    right: DataFrame,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "raise",
    keys: Sequence[str] | None = None,
) -> Alignment:
    """Match the columns of two DataFrames.

    ``compare_columns`` keeps only the listed common names, in list order, dropping repeats.
    With ``on_missing='raise'`` a listed name absent on either side raises ``ValueError`` even
    if it is also ignored; with ``'warn'`` it is dropped with a warning. Ignored names always
    win. Without a list, every common column is compared, sorted by upper-cased name.

    ``keys`` are common names (any case) that must exist on both sides; they are carried
    separately from the compared columns, so ignoring a key never breaks a join.
    """
    if on_missing not in ("raise", "warn"):
        raise ValueError("on_missing must be 'raise' or 'warn'")
    lf = side_fields(left, left_renames, "left")
    rf = side_fields(right, right_renames, "right")
    ignored = set(_upper_list(ignore_columns))
    common = [n for n in sorted(lf) if n in rf]

    if compare_columns is not None:
        wanted = _upper_list(compare_columns)
        missing = [n for n in wanted if n not in lf or n not in rf]
        if missing:
            msg = "compare_columns not present on both sides: " + ", ".join(missing)
            if on_missing == "raise":
                raise ValueError(msg)
            warnings.warn(msg, stacklevel=2)
            log.warning(msg)
        names = [n for n in wanted if n in lf and n in rf and n not in ignored]
    else:
        names = [n for n in common if n not in ignored]
    if not names:
        raise ValueError("no common columns to compare")

    key_names = _upper_list(keys)
    for k in key_names:
        if k not in lf or k not in rf:
            side = "left" if k not in lf else "right"
            raise ValueError(f"key column {k} is missing on the {side} side")

    for n in names:
        for side, fields in (("left", lf), ("right", rf)):
            if not is_comparable(fields[n].dtype):
                raise ValueError(
                    f"column {n} ({side} type {fields[n].dtype.simpleString()}) cannot be "
                    "compared for equality; add it to ignore_columns"
                )

    all_names = names + [k for k in key_names if k not in names]
    types = common_types(left, right, [(lf[n], rf[n]) for n in all_names])
    pairs = {n: ColumnPair(n, lf[n], rf[n], t) for n, t in zip(all_names, types)}
    return Alignment(
        left=left,
        right=right,
        columns=[pairs[n] for n in names],
        keys=[pairs[k] for k in key_names],
        left_fields=lf,
        right_fields=rf,
        ignored=ignored,
    )


def report_drift(al: Alignment, left_label: str = "left", right_label: str = "right") -> None:
    """Log the columns each side holds that are left out of the comparison."""
    lo, ro = al.left_only(), al.right_only()
    if lo:
        log.warning("columns only in %s: %s", left_label, ", ".join(lo))
    if ro:
        log.warning("columns only in %s: %s", right_label, ", ".join(ro))


def drift_rows(
    left: DataFrame,
    right: DataFrame,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
) -> list[tuple[str, str | None, str | None, str]]:
    """``(col_nm, type_1, type_2, status)`` per upper-cased name found on either side."""
    lf = side_fields(left, left_renames, "left")
    rf = side_fields(right, right_renames, "right")
    ignored = set(_upper_list(ignore_columns))
    rows = []
    for n in sorted(set(lf) | set(rf)):
        t1 = lf[n].dtype.simpleString() if n in lf else None
        t2 = rf[n].dtype.simpleString() if n in rf else None
        if n in ignored:
            status = "IGNORED"
        elif n in lf and n in rf:
            status = "COMMON"
        else:
            status = "LEFT_ONLY" if n in lf else "RIGHT_ONLY"
        rows.append((n, t1, t2, status))
    return rows


def unsupported_rows(
    left: DataFrame,
    right: DataFrame,
    *,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
) -> list[tuple[str, str, str]]:
    """``(col_nm, side, data_type)`` per side and common column holding a map or variant."""
    lf = side_fields(left, left_renames, "left")
    rf = side_fields(right, right_renames, "right")
    rows = []
    for n in sorted(set(lf) & set(rf)):
        for side, fields in (("left", lf), ("right", rf)):
            if not is_comparable(fields[n].dtype):
                rows.append((n, side, fields[n].dtype.simpleString()))
    return rows


def _shape(dtype: T.DataType) -> T.DataType:
    """The type with nullability and struct field names erased."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_shape(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_shape(dtype.keyType), _shape(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f"_{i}", _shape(f.dataType), True) for i, f in enumerate(dtype.fields)]
        )
    return dtype


def type_drift_rows(
    left: DataFrame, right: DataFrame, *, ignore_columns: Iterable[str] | None = None
) -> list[tuple[str, str, str]]:
    """``(col_nm, type_1, type_2)`` per compared column whose declared types differ.

    Types that differ only in nullability or struct field names count as equal.
    """
    lf = side_fields(left, None, "left")
    rf = side_fields(right, None, "right")
    ignored = set(_upper_list(ignore_columns))
    rows = []
    for n in sorted(set(lf) & set(rf)):
        if n in ignored:
            continue
        if _shape(lf[n].dtype) != _shape(rf[n].dtype):
            rows.append((n, lf[n].dtype.simpleString(), rf[n].dtype.simpleString()))
    return rows


def lit_or_null(c: Column, value: object) -> Column:
    """``c = value``, or ``c IS NULL`` when value is None; the value is never trimmed."""
    return c.isNull() if value is None else c == F.lit(value)
