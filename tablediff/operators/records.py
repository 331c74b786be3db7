"""Record selection: ``column = value`` filters and batches of record lookups.

A single-record comparison is the keyed comparison with a filter in front. The filter uses
raw (untrimmed) values, ``None`` meaning ``IS NULL``, and names matched ignoring case; Catalyst
pushes it into the Parquet scan, so only the record's row groups are read.

A batch of lookups (one row per request) is answered with two joins instead of one job per
request: requests join the left side, and the result joins the right side, each on the
requested id compared null-safely. An optional key (e.g. a contract id that may be left
NULL to mean "any") is checked as a join condition on each side separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import col
from tablediff.operators.keyed import side_projection
from tablediff.plans.align import Alignment, Field, lit_or_null


def resolve_filter_field(fields: Mapping[str, Field], name: str, side: str) -> Field:
    """A filter column by physical name first, then by common name, ignoring case."""
    up = name.upper()
    for f in fields.values():
        if f.physical.upper() == up:
            return f
    if up in fields:
        return fields[up]
    raise ValueError(f"where column {name!r} is missing on the {side} side")


def where_condition(df: DataFrame, fields: Mapping[str, Field], where: Mapping, side: str) -> Column:
    conds = [
        lit_or_null(col(resolve_filter_field(fields, k, side).physical, df), v)
        for k, v in where.items()
    ]
    return reduce(lambda a, b: a & b, conds)


def validate_where(where: object) -> Mapping:
    if not isinstance(where, Mapping) or not where:
        raise ValueError("where must be a non-empty {column: value} mapping")
    return where


def record_keys(al_fields: tuple[Mapping[str, Field], Mapping[str, Field]], where: Mapping) -> list[str]:
    """Join keys of a record comparison: the ``where`` names as common names.

    A name that only matches the physical name of a column renamed to something else is
    rejected, since the two sides could not be joined on it.
    """
    keys = []
    for name in where:
        up = name.upper()
        for side, fields in zip(("left", "right"), al_fields):
            renamed = [f for f in fields.values() if f.physical.upper() == up and f.upper != up]
            if up not in fields and renamed:
                raise ValueError(
                    f"key {name!r} was renamed to {renamed[0].common!r} on the {side} side; "
                    "use the common name"
                )
        for side, fields in zip(("left", "right"), al_fields):
            if up not in fields:
                raise ValueError(f"key column {name!r} is missing on the {side} side")
        keys.append(name)
    return keys


# Rows with a NULL key all match each other's requests; they are spread over this many tasks.
NULL_PARTS = 32


def _with_part(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``_part``: a hash of the row if one of ``keys`` is NULL, else 0."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(NULL_PARTS))
    return rows.withColumn("_part", F.when(_any_null(keys), part).otherwise(0))


def _in_every_part(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``requests``, those with a NULL among ``keys`` once for every value of ``_part``."""
    last = F.when(_any_null(keys), NULL_PARTS - 1).otherwise(0).cast("bigint")
    return requests.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))


def _any_null(names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names], F.lit(False))


def lookup_pairs(
    al: Alignment,
    requests: DataFrame,
    *,
    request_id: str,
    exact: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pairs of left and right rows selected by each request.

    ``exact`` maps request columns to key columns (common names) that must equal the
    requested value null-safely (a NULL request selects NULL keys). ``optional`` maps request
    columns to key columns that must equal the value when it is not NULL. Each selected left
    row pairs with each selected right row of the same request; repeated requests repeat rows.
    The result has ``_req`` (the request id) plus the columns of :func:`keyed.pairs`.
    """
    optional = optional or {}
    key_index = {k.name: j for j, k in enumerate(al.keys)}
    req_cols = [col(request_id, requests).alias("_req")]
    spec: list[tuple[str, int, bool]] = []
    for n, (rc, kc) in enumerate(list(exact.items()) + list(optional.items())):
        j = key_index.get(kc.upper())
        if j is None:
            raise ValueError(f"request column {rc!r} maps to {kc!r}, which is not a key")
        req_cols.append(col(rc, requests).alias(f"_q{n}"))
        spec.append((f"_q{n}", j, n < len(exact)))
    req = requests.select(*req_cols)

    def cond(prefix: str) -> Column:
        parts = []
        for q, j, is_exact in spec:
            k = F.col(f"{prefix}{j}")
            parts.append(
                F.col(q).eqNullSafe(k) if is_exact else (F.col(q).isNull() | (F.col(q) == k))
            )
        return reduce(lambda a, b: a & b, parts)

    asked = [q for q, _, is_exact in spec if is_exact]
    pairs = req
    for side, prefix in (("left", "_k"), ("right", "_rk")):
        rows = _with_part(side_projection(al, side), [f"{prefix}{j}" for _, j, is_exact in spec if is_exact])
        rows = rows.withColumnRenamed("_part", "_row_part")
        same_part = F.col("_part") == F.col("_row_part")
        pairs = _in_every_part(pairs, asked).join(rows, cond(prefix) & same_part, "inner").drop("_part", "_row_part")
    return pairs


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[col(n, df) for n in names])
