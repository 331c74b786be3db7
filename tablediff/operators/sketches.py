"""Cheap checks before, or instead of, a full comparison.

* :func:`key_overlap` estimates distinct keys per side and shared keys with theta sketches:
  each task builds a fixed-size sketch, sketches merge in one tiny aggregation, and the
  intersection is a sketch operation, so cost is one scan and no key shuffle.
* :func:`multiset_fingerprint` decides whether two tables hold the same rows (repeats
  counted) from order-independent sums of two independent 64-bit row hashes.
* :func:`key_sample` keeps a key with a fixed probability decided by the key value alone,
  so both sides keep the same keys and a join of samples is a sample of the join.
* :func:`checksum_drilldown` finds the keys whose rows differ: it compares checksums of key
  buckets, then the rows of the differing buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import col, hash_limbs, row_hash
from tablediff.operators.setdiff import internal_names
from tablediff.plans.align import Alignment

HASH_SEEDS = (17, 1_000_003)


def key_overlap(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, lg_nom_entries: int = 16
) -> DataFrame:
    """One row: ``left_ids``, ``right_ids``, ``common_ids`` as estimates (doubles).

    NULLs are not counted. With ``lg_nom_entries=16`` the relative standard error is about
    0.4% for large sets, and counts below 65,536 are exact.
    """
    lp = left.select(F.lit(0).alias("_s"), col(left_key, left).alias("_k"))
    rp = right.select(F.lit(1).alias("_s"), col(right_key, right).alias("_k"))
    u = lp.union(rp).where(F.col("_k").isNotNull())
    sk = u.agg(
        F.theta_sketch_agg(F.when(F.col("_s") == 0, F.col("_k")), lg_nom_entries).alias("l"),
        F.theta_sketch_agg(F.when(F.col("_s") == 1, F.col("_k")), lg_nom_entries).alias("r"),
    )
    return sk.select(
        F.theta_sketch_estimate("l").cast("double").alias("left_ids"),
        F.theta_sketch_estimate("r").cast("double").alias("right_ids"),
        F.theta_sketch_estimate(F.theta_intersection("l", "r")).cast("double").alias("common_ids"),
    )


def _digest(al: Alignment) -> tuple[DataFrame, list[str]]:
    """Tagged union of normalised rows (cast to the shared types) plus two row hashes."""
    typed = al.left.select(
        F.lit(0).alias("_side"),
        *[c.alias(n) for c, n in zip(al.left_cols(trim=True, typed=True), internal_names(al))],
    ).union(
        al.right.select(
            F.lit(1).alias("_side"),
            *[c.alias(n) for c, n in zip(al.right_cols(trim=True, typed=True), internal_names(al))],
        )
    )
    cells = [F.col(n) for n in internal_names(al)]
    types = [typed.schema[n].dataType for n in internal_names(al)]
    hashes = [row_hash(cells, types, s).alias(f"_h{i}") for i, s in enumerate(HASH_SEEDS)]
    return typed.select("_side", *internal_names(al), *hashes), [f"_h{i}" for i in range(2)]


def _limb_sums(hash_cols: Sequence[str], weight: Column | None = None) -> list[Column]:
    sums = []
    for h in hash_cols:
        for limb in hash_limbs(F.col(h), f"{h}_"):
            v = limb if weight is None else limb * weight
            sums.append(F.sum(v).alias(f"{h}_{len(sums) % 4}"))
    return sums


def multiset_fingerprint(al: Alignment) -> DataFrame:
    """One row: ``same``, true when both sides hold the same multiset of normalised rows.

    Each side's fingerprint is its row count plus, per hash, the exact sums of the four
    16-bit limbs of every row's hash. Equal multisets always give equal fingerprints; unequal
    ones collide only if two independent 64-bit hash sums agree (probability ~2^-128 for
    random data). One scan per side and a global aggregation; nothing is shuffled by row.
    """
    digest, hashes = _digest(al)
    per_side = digest.groupBy("_side").agg(F.count(F.lit(1)).alias("_n"), *_limb_sums(hashes))
    fp_cols = ["_n"] + [f"{h}_{i}" for h in hashes for i in range(4)]
    # one row per side; compare the two by a fixed-size aggregation instead of a join
    agg = per_side.agg(
        F.count(F.lit(1)).alias("_sides"),
        *[F.min(c).alias(f"lo_{c}") for c in fp_cols],
        *[F.max(c).alias(f"hi_{c}") for c in fp_cols],
        *[F.max(F.when(F.col("_side") == 0, F.col("_n"))).alias("_ln")],
        *[F.max(F.when(F.col("_side") == 1, F.col("_n"))).alias("_rn")],
    )
    equal = F.lit(True)
    for c in fp_cols:
        equal = equal & (F.col(f"lo_{c}") == F.col(f"hi_{c}"))
    both_empty = F.col("_sides") == 0
    one_empty = F.col("_sides") == 1
    return agg.select(
        F.when(both_empty, F.lit(True)).when(one_empty, F.lit(False)).otherwise(equal).alias("same")
    )


def key_sample(c: Column, fraction: float, resolution: int = 1_000_000) -> Column:
    """True for a deterministic ``fraction`` of key values, the same on every side and run."""
    return F.pmod(F.xxhash64(c), F.lit(resolution)) < F.lit(int(fraction * resolution))


def checksum_drilldown(al: Alignment, key_names: Sequence[str], buckets: int = 1 << 20) -> DataFrame:
    """Distinct key values whose row sets differ between the sides (set semantics).

    Rows fall into ``buckets`` by their key. The first pass sums row hashes per bucket, left rows
    counting for and right rows against, and moves only these sums. The second pass compares the
    rows themselves, but only those of buckets whose sums differ. A difference is missed only if
    two independent 64-bit hash sums cancel out. More buckets leave fewer equal rows to compare.
    """
    names = internal_names(al)
    index = {p.name: i for i, p in enumerate(al.columns)}
    missing = [k for k in key_names if k.upper() not in index]
    if missing:
        raise ValueError(f"key {missing[0]!r} is not a compared column")
    places = [index[k.upper()] for k in key_names]
    keys = [F.col(names[i]) for i in places]
    digest, hashes = _digest(al)
    digest = digest.withColumn("_bucket", F.pmod(F.xxhash64(*keys, *[k.isNull() for k in keys]), F.lit(buckets)))

    sign = F.when(F.col("_side") == 0, 1).otherwise(-1)
    sums = digest.groupBy("_bucket").agg(F.sum(sign).alias("_n"), *_limb_sums(hashes, sign))
    unequal = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in sums.columns if c != "_bucket"])
    suspicious = digest.drop(*hashes).join(sums.where(unequal).select("_bucket"), "_bucket", "left_semi")
    one_sided = suspicious.groupBy(*names).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi")).where("_lo = _hi")
    return one_sided.select(*[F.col(names[i]).alias(al.columns[i].out) for i in places]).distinct()
