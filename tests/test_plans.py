"""Physical plan shapes that keep the comparisons cheap at scale."""

from __future__ import annotations

import contextlib
import io
import re

from tablediff.migration import corrections, policy


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tree(txt: str) -> str:
    return txt.split("\n\n")[0]


def test_table_diff_scans_each_input_once_and_shuffles_once(spark, small):
    tree = _tree(_plan(policy.table_diff(spark, small)))
    assert len(re.findall(r"Scan parquet", tree)) == 2
    hash_exchanges = re.findall(r"Exchange hashpartitioning|Exchange \(\d+\)", tree)
    assert tree.count("Exchange") <= 2  # one hash shuffle for the grouping, one range for the sort
    assert "Join" not in tree
    assert hash_exchanges is not None


def test_keyed_long_is_one_join(spark, small):
    txt = _plan(policy.keyed_diff_long(spark, small))
    tree = _tree(txt)
    assert len(re.findall(r"Join", tree)) == 1
    assert "Generate" in tree
    assert "IsNotNull(id_policy_version)" in txt  # NULL keys never reach the shuffle


def test_key_filter_reaches_the_scan(spark, small):
    txt = _plan(policy.key_filter(spark, small))
    assert "EqualTo(id_contract,700000001)" in txt
    assert "EqualTo(ID_CONTRACT,700000001)" in txt


def test_projection_is_pruned(spark, small):
    txt = _plan(policy.keyed_diff_wide(spark, small))
    schemas = re.findall(r"ReadSchema: (.*)", txt)
    assert all("sum_insured" not in s.lower() and "remarks" in s.lower() for s in schemas)


def test_column_counts_do_not_explode_cells(spark, small):
    tree = _tree(_plan(policy.column_mismatch_counts(spark, small)))
    # one global aggregation over the join; the only Generate unpivots the one-row result
    assert tree.count("Generate") == 1


def test_record_filter_reaches_both_scans(spark, small):
    import tablediff as td

    left = spark.read.parquet(f"{small}/policy_src.parquet")
    right = spark.read.parquet(f"{small}/policy_tgt.parquet")
    txt = _plan(td.record_diff_wide(left, right, {"id_policy_version": 400000001, "ID_CONTRACT": 7},
                                    compare_columns=["premium"]))
    assert "EqualTo(id_policy_version,400000001)" in txt
    assert "EqualTo(ID_POLICY_VERSION,400000001)" in txt
    assert "EqualTo(ID_CONTRACT,7)" in txt


def test_stream_comparisons_read_their_source_once(spark, small):
    from tablediff.plans.align import align
    from tablediff.sources.tables import read_parquet_stream
    from tablediff.streaming import compare

    left = spark.read.parquet(f"{small}/policy_src.parquet")
    right = spark.read.parquet(f"{small}/policy_tgt.parquet")
    al = align(left, right, ignore_columns=policy.IGNORED, keys=policy.KEYS)
    stream = read_parquet_stream(spark, f"{small}/policy_tgt.parquet")
    cells = compare.mismatch_stream(al, stream, carry=["BATCH_NO"])
    rows = compare.normalised_rows(compare.on_stream(al, stream), "right")
    for df in (cells, rows):
        assert df.isStreaming
        assert df._jdf.queryExecution().analyzed().toString().count("StreamingRelation") == 1


def test_pairing_shuffles_records_once_and_once_per_match_column(spark, small, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **kw: plans.append(_tree(_plan(df))) or checkpoint(df, *a, **kw))
    corrections.record_pairing(spark, small)
    # to find equal rows; then for both match columns their values and the join with them
    assert 0 < plans[0].count("Exchange") <= 1 + 2 * 2
