from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tablediff.llm.packing import pack, pack_documents, packed_sequences

SIZES = (8, 16, 64)


@given(st.lists(st.integers(1, 64), max_size=60))
def test_bins_hold_their_items_and_fit_them_tightly(lengths):
    places, capacities = pack(lengths, SIZES, 2)
    bins = defaultdict(list)
    for n, (target, offset) in zip(lengths, places):
        bins[target].append((offset, n))
    assert len(bins) == len(capacities)
    for target, items in bins.items():
        end = 0
        for offset, n in sorted(items):
            assert offset == end
            end += n
        assert capacities[target] == min(c for c in SIZES if c >= end)


def test_every_unit_is_packed_once(spark):
    rng = random.Random(2)
    lengths = [(i, rng.choice([1, 30, 64, 65, 500])) for i in range(9000)] + [(3, 70), (None, 5), (-1, None), (-2, 0)]
    lengths.append((-3, 100_000))
    rows = pack_documents(spark.createDataFrame(lengths, "doc_id bigint, length int"), SIZES, 2).collect()
    total, by_sequence = defaultdict(int), defaultdict(int)
    for r in rows:
        total[r.doc_id] += r.piece_length
        if r.piece_length:
            by_sequence[r.sequence_id, r.sequence_capacity] += r.piece_length
        else:
            assert r.sequence_id is None and r.sequence_capacity is None
    want = defaultdict(int)
    for i, n in lengths:
        want[i] += n or 0
    assert total == want
    assert all(used <= capacity for (_, capacity), used in by_sequence.items())
    assert sum(by_sequence.values()) > 0.98 * sum(c for _, c in by_sequence)


def test_odd_tables(spark, make_docs):
    assert packed_sequences(make_docs([])).collect() == []
    rows = packed_sequences(make_docs([(1, None), (2, "a b c")])).collect()
    assert sorted((r.doc_id, r.piece_length) for r in rows) == [(1, 0), (2, 3)]
