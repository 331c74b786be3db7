"""Batches of record lookups, against a brute-force version."""

from __future__ import annotations

from collections import Counter

from tablediff.operators.records import lookup_pairs
from tablediff.plans.align import align


def test_requests_for_missing_ids_find_every_row_without_one(spark):
    left = [(None, i % 3, f"l{i}") for i in range(40)] + [(1, 1, "x"), (1, None, "y"), (None, None, "z")]
    right = [(None, i % 2, f"r{i}") for i in range(30)] + [(1, 1, "x"), (1, 1, "x"), (2, 1, "w")]
    asked = [(1, None, None), (2, None, 1), (3, 1, None), (4, 1, 1), (5, 9, None), (5, None, 1)]
    schema = "id bigint, contract bigint, v string"
    al = align(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), keys=["id", "contract"])
    requests = spark.createDataFrame(asked, "request bigint, id bigint, contract bigint")
    found = lookup_pairs(al, requests, request_id="request", exact={"id": "id"}, optional={"contract": "contract"})

    def chosen(rows, id_, contract):
        return [r for r in rows if r[0] == id_ and (contract is None or r[1] == contract)]

    expected = Counter(
        (request, a[2], b[2]) for request, i, c in asked for a in chosen(left, i, c) for b in chosen(right, i, c)
    )
    v = al.names.index("V")
    assert Counter(map(tuple, found.select("_req", f"_l{v}", f"_r{v}").collect())) == expected
