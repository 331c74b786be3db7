"""Helpers of the text-operator tests. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with internal ones."""

    def make(rows, **more):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, count int, k string"
        full = [
            (i, t, more.get("lang", {}).get(i), more.get("source", {}).get(i), None if t is None else len(t), 7, "x")
            for i, t in rows
        ]
        return spark.createDataFrame(full, schema)

    return make


@pytest.fixture
def words():
    """A repeatable source of random word lists."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=rng.randint(2, 8))) for _ in range(3000)]
    return lambda n: rng.choices(vocabulary, k=n)
