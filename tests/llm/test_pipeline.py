from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_apply_to_documents(spark, make_docs, words, tmp_path):
    rng = random.Random(3)
    shared = " ".join(words(60))
    rows = [(i, " ".join(words(rng.randint(20, 90)))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(5)] + [(200 + i, f"{' '.join(words(80))} {shared}") for i in range(4)]
    rows += [(300, None), (301, "123 - 456")]
    docs = make_docs(rows, lang={i: "en" for i, _ in rows}, source={i: f"s{i % 3}" for i, _ in rows})
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept, columns = docs, docs.columns
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns, name
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert ids[0] == {i for i, _ in rows} - {300, 301}
    assert ids[1] == ids[0] - {100 + i for i in range(5)}
    assert ids[2] == ids[1] >= ids[3]
    assert sum(shared in r.text for r in kept.collect()) <= 2

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[3]


def test_columns_may_have_any_name(spark, make_docs, words):
    rows = [(i, " ".join(words(40))) for i in range(12)]
    docs = make_docs(rows + [(20, f"{rows[0][1]} {' '.join(words(30))}"), (None, rows[1][1]), (21, None)], lang={i: "en" for i in range(12)})
    for name in ("_id", "_spans", "_copies", "_copy", "_taken_id", "_Row", "size", "fingerprint"):
        docs = docs.withColumn(name, F.lit(7))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, "")
        assert kept.count() > 0 and (name == "packing" or kept.columns == docs.columns), name
        assert stage(spark, docs.limit(0), "").isEmpty(), name
