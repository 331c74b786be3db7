from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablediff.llm.importance import benchmark_like_documents, ranked, resample


def features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute_force(rows, target):
    corpus = Counter(b for _, t in rows for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    big_s, big_t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (big_s + 10_000) / ((corpus[b] + 1) * (big_t + 10_000)))) for b in corpus}
    out = []
    for i, t in rows:
        n, found = features(t)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[: 5 * len(able) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def test_draw_equals_brute_force(spark, make_docs, words, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.choice([" ", "-", "\n"]).join(words(rng.choice([0, 1, 2, 19, 20, 60])))) for i in range(400)]
    rows += [(1000, None), (1001, "É a\x00B ÉÀ"), (1002, " ".join(words(70_000))), (7, "the same id " * 9)]
    target = [" ".join(words(40)) for _ in range(30)] + [None, rows[5][1]]
    make_docs(rows).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(target)), "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = benchmark_like_documents(spark, str(tmp_path))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, target)


def test_documents_like_the_target_are_drawn(spark, make_docs, words):
    near, far = words(50), words(5000)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(near if i % 20 == 0 else far, k=50))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=50)),) for _ in range(20)], "text string")
    got = resample(make_docs(rows), target, 5, 20, 42).where("rank IS NOT NULL").collect()
    assert sorted(r.rank for r in got) == list(range(1, 21)) and all(r.doc_id % 20 == 0 for r in got)


@pytest.mark.parametrize("segment_rows", [7, 100, 10**6])
def test_ranks_equal_one_sort(spark, tmp_path, segment_rows):
    rng = random.Random(4)
    # a third of the rows have one score
    rows = [(rng.choice([5, rng.randint(0, 9), rng.randint(-(10**9), 10**9)]), i) for i in range(3000)]
    spark.createDataFrame(rows, "a bigint, b bigint").repartition(9).write.parquet(str(tmp_path / "rows"))
    got = ranked(spark.read.parquet(str(tmp_path / "rows")), ["a", "b"], segment_rows).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(*r, n) for n, r in enumerate(sorted(rows), 1)]


def test_no_documents(spark, make_docs):
    empty = make_docs([])
    assert resample(empty, empty, 5, 20, 42).collect() == []
    got = resample(make_docs([(None, "a"), (2, None)]), empty, 100, 0, 42).select("doc_id", "rank")
    assert {r.doc_id for r in got.collect()} == {None, 2} and got.agg(F.max("rank")).first()[0] == 2
