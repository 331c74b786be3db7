"""Jobs driven by the ``pair_spec`` configuration table: one comparison per configured pair.

Each ``pair_spec`` row names a left and a right table of the data folder, the key columns,
the ignored columns and the sort columns (common names, any letter case). The configuration
is small and read once on the driver; every comparison it describes runs as its own Spark
plan, and per-pair results are stacked with ``unionByName`` into one lazy result.
"""

from __future__ import annotations

import logging
import re
from difflib import SequenceMatcher

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tablediff.functions.cells import col, distinct_rows, is_comparable, same
from tablediff.migration.common import load, pair_specs
from tablediff.operators import keyed, persist, setdiff, sketches
from tablediff.plans.align import align, side_fields, type_drift_rows

log = logging.getLogger("tablediff.migration.pairs")

# side labels of the migration reports: 'Fab' marks legacy rows, 'SAS' migrated rows
SIDE_LABELS = ("Fab", "SAS")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(f"unknown table {name!r}")
    try:
        return load(spark, data_dir, name)[name]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"unknown table {name!r}") from exc


def _sides(spark: SparkSession, data_dir: str, spec: Row) -> tuple[DataFrame, DataFrame]:
    return _table(spark, data_dir, spec["left_table"]), _table(spark, data_dir, spec["right_table"])


def _check_names(spec: Row, left: DataFrame, right: DataFrame, names, what: str) -> None:
    lf, rf = side_fields(left, None, "left"), side_fields(right, None, "right")
    for n in names or ():
        if n.upper() not in lf and n.upper() not in rf:
            raise ValueError(f"pair {spec['pair_name']}: unknown {what} column {n!r}")


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured pair, compared columns whose declared types differ between sides."""
    rows = []
    for spec in pair_specs(spark, data_dir):
        left, right = _sides(spark, data_dir, spec)
        for n, t1, t2 in type_drift_rows(left, right, ignore_columns=spec["ignore_columns"]):
            rows.append((spec["pair_name"], n, t1, t2))
    return spark.createDataFrame(
        rows, "pair_name string, col_nm string, type_1 string, type_2 string"
    )


def table_fingerprint_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured pair, whether both tables hold the same rows with the same repeats."""
    frames = []
    for spec in pair_specs(spark, data_dir):
        left, right = _sides(spark, data_dir, spec)
        al = align(left, right, ignore_columns=spec["ignore_columns"])
        frames.append(
            sketches.multiset_fingerprint(al).select(
                F.lit(spec["pair_id"]).cast("int").alias("pair_id"), "same"
            )
        )
    return _stack(frames)


def pair_spec_mismatch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching cells of every configured pair, traced to the pair and the key values."""
    frames = []
    for spec in pair_specs(spark, data_dir):
        left, right = _sides(spark, data_dir, spec)
        _check_names(spec, left, right, spec["ignore_columns"], "ignored")
        al = align(left, right, ignore_columns=spec["ignore_columns"], keys=spec["key_columns"])
        key_text = F.concat_ws("|", *[F.col(f"_k{j}").cast("string") for j in range(len(al.keys))])
        lead = [F.lit(spec["pair_name"]).alias("pair_name"), key_text.alias("key_text")]
        frames.append(
            keyed.long(
                al, keyed.weighted_pairs(al), lead=lead, only_diff=True, comp=False,
                weight=keyed.WEIGHT,
            )
        )
    return _stack(frames)


def pair_spec_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured pair: input row counts and one-sided row counts of the table diff.

    Each pair's one-sided rows are saved as table ``<pair_name>_<pair_id>_diff`` (replacing an
    earlier one). The counts are observed while that table is written, so each pair costs
    one pass over its inputs. A pair that names an unknown table fails by itself: the
    others are still compared and saved, then one error names every failed pair and its cause.
    """
    results, failed = [], []
    for spec in pair_specs(spark, data_dir):
        try:
            results.append(_summarise(spark, data_dir, spec))
        except ValueError as exc:
            failed.append(f"pair {spec['pair_id']} ({spec['pair_name']}): {exc}")
    if failed:
        raise ValueError("; ".join(failed))
    return spark.createDataFrame(
        results,
        "pair_id int, pair_name string, left_rows bigint, right_rows bigint, "
        "left_only bigint, right_only bigint",
    )


def _summarise(spark: SparkSession, data_dir: str, spec: Row) -> tuple:
    """Save one pair's one-sided rows and return its row of the summary."""
    left, right = _sides(spark, data_dir, spec)
    al = align(left, right, ignore_columns=spec["ignore_columns"])
    u = setdiff.tagged_union(al, trim=True)
    g = u.groupBy(*setdiff.internal_names(al)).agg(
        F.count_if(F.col("_side") == 0).alias("_n1"),
        F.count_if(F.col("_side") == 1).alias("_n2"),
    )
    obs = Observation(f"pair_{spec['pair_id']}")
    g = g.observe(
        obs,
        F.coalesce(F.sum("_n1"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum("_n2"), F.lit(0)).alias("right_rows"),
        F.count_if((F.col("_n1") > 0) & (F.col("_n2") == 0)).alias("left_only"),
        F.count_if((F.col("_n2") > 0) & (F.col("_n1") == 0)).alias("right_only"),
    )
    one_sided = g.where((F.col("_n1") == 0) | (F.col("_n2") == 0))
    tag = F.when(F.col("_n1") > 0, F.lit(SIDE_LABELS[0])).otherwise(F.lit(SIDE_LABELS[1]))
    rows = one_sided.select(
        tag.alias("src"),
        *[F.col(n).alias(p.out) for n, p in zip(setdiff.internal_names(al), al.columns)],
    )
    persist.save_table(rows, f"{spec['pair_name']}_{spec['pair_id']}_diff", mode="overwrite")
    m = obs.get
    counts = tuple(int(m[c]) for c in ("left_rows", "right_rows", "left_only", "right_only"))
    log.info("pair %s: %s", spec["pair_name"], counts)
    return (spec["pair_id"], spec["pair_name"], *counts)


def _normalized(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def _name_score(a: str, b: str) -> float:
    """Similarity of two column names once case and separators are ignored (0..1)."""
    x, y = _normalized(a), _normalized(b)
    if x == y:
        return 1.0
    return SequenceMatcher(None, x, y).ratio()


def _is_known(known: dict, spec: Row, a: str, b: str) -> bool:
    """Whether the configured renames already map columns ``a`` (left) and ``b`` (right)
    to one common name."""
    lt, rt = spec["left_table"], spec["right_table"]
    ca, cb = known.get((lt, a), a), known.get((rt, b), b)
    return ca == cb


def rename_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which one-side-only columns of each pair are one column under two names.

    Candidates pair every left-only with every right-only column of a pair whose types can
    be compared. Evidence per candidate: the similarity of the names, and the share of
    key-matched record pairs whose values are equal, computed for all candidates of a pair
    in one join and one aggregation. The known renames of ``column_renames`` that hold in
    the data set the bar: a candidate is suggested when it matches at least as well as the
    weakest known rename, less a tenth (0.8 when none applies), and its names are alike.
    """
    cfg = load(spark, data_dir, "column_renames")["column_renames"]
    specs = pair_specs(spark, data_dir)
    tables = {s[side] for s in specs for side in ("left_table", "right_table")}
    known = {
        (r["table_name"], r["original_name"].upper()): r["common_name"].upper()
        for r in cfg.where(F.col("table_name").isin(*tables)).collect()
    }
    evidence = []
    for spec in specs:
        left, right = _sides(spark, data_dir, spec)
        lf, rf = side_fields(left, None, "left"), side_fields(right, None, "right")
        ignored = {n.upper() for n in spec["ignore_columns"]}
        lonly = [n for n in lf if n not in rf and n not in ignored]
        ronly = [n for n in rf if n not in lf and n not in ignored]
        cands = [
            (a, b)
            for a in lonly
            for b in ronly
            if _comparable(left, right, lf[a].physical, rf[b].physical)
        ]
        if not cands:
            continue
        keys = spec["key_columns"]
        lp = left.select(
            *[col(k, left).alias(f"_k{j}") for j, k in enumerate(_phys(lf, keys))],
            *[col(lf[a].physical, left).alias(f"_a{i}") for i, (a, _) in enumerate(cands)],
        )
        rp = right.select(
            *[col(k, right).alias(f"_rk{j}") for j, k in enumerate(_phys(rf, keys))],
            *[col(rf[b].physical, right).alias(f"_b{i}") for i, (_, b) in enumerate(cands)],
        )
        cond = F.lit(True)
        for j in range(len(keys)):
            cond = cond & (F.col(f"_k{j}") == F.col(f"_rk{j}"))
        # copies of a row join once and count as often as they occur; two NULLs say nothing
        weight = F.col("_nl") * F.col("_nr")
        counts = []
        for i, (a, b) in enumerate(cands):
            l, r = F.col(f"_a{i}"), F.col(f"_b{i}")
            valued = l.isNotNull() | r.isNotNull()
            alike = valued & same(l, r, lf[a].dtype, rf[b].dtype)
            counts += [F.sum(F.when(valued, weight)).alias(f"_n{i}"), F.sum(F.when(alike, weight)).alias(f"_m{i}")]
        # one row of counters per pair: the only thing that reaches the driver
        stats = distinct_rows(lp, "_nl").join(distinct_rows(rp, "_nr"), cond, "inner").agg(*counts).first()
        for i, (a, b) in enumerate(cands):
            n = stats[f"_n{i}"] or 0
            evidence.append(
                (
                    spec["pair_name"],
                    lf[a].physical,
                    rf[b].physical,
                    _name_score(a, b),
                    ((stats[f"_m{i}"] or 0) / n) if n else None,
                    n,
                    _is_known(known, spec, a, b),
                )
            )
    known_rates = [e[4] for e in evidence if e[6] and e[4] is not None]
    bar = (min(known_rates) - 0.1) if known_rates else 0.8
    rows = [(*e, bool(e[4] is not None and e[4] >= bar and e[3] >= 0.5)) for e in evidence]
    return spark.createDataFrame(
        rows,
        "pair_name string, left_column string, right_column string, name_score double, "
        "value_match_rate double, compared_pairs bigint, known boolean, suggested boolean",
    )


def _phys(fields, names) -> list[str]:
    out = []
    for n in names:
        if n.upper() not in fields:
            raise ValueError(f"key column {n!r} missing")
        out.append(fields[n.upper()].physical)
    return out


def _family(dtype) -> str:
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.NumericType):
        return "number"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return dtype.simpleString()


def _comparable(left: DataFrame, right: DataFrame, a: str, b: str) -> bool:
    """Candidates must hold comparable values of one family (text, number, time, or the
    same nested type); comparing text with numbers would only test Spark's casts."""
    ta, tb = left.schema[a].dataType, right.schema[b].dataType
    return is_comparable(ta) and is_comparable(tb) and _family(ta) == _family(tb)
