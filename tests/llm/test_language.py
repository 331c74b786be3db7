from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tablediff.llm.language import UNKNOWN, Model, fit, fit_model, identified_documents, identify, label_probabilities, read_words, word_scores

import pyarrow as pa

# invented words with the endings of three languages
ENDINGS = {"de": ["ung", "keit", "schen", "der"], "en": ["ing", "tion", "the", "ly"], "es": ["ción", "mente", "que", "ado"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices("abdeglmnprstu", k=rng.randint(0, 4))) + rng.choice(ENDINGS[lang]) for _ in range(n))


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    got = label_probabilities(scores, np.array([0, 2, 6, 7]), moves)
    for a, b in ((0, 2), (2, 6), (6, 7)):
        want = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            total = sum(scores[a + t, y] for t, y in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:]))
            for t, y in enumerate(path):
                want[t, y] += np.exp(total)
        np.testing.assert_allclose(got[a:b], want / want.sum(axis=1, keepdims=True), atol=1e-5)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [lang for lang in ENDINGS for _ in range(60)]
    return fit([sentence(rng, x, 60) for x in labels], labels)


def test_words_of_switched_text_get_their_own_language(model):
    rng = random.Random(2)
    parts = ["en", "es", "de", "en"]
    words = read_words(pa.array([" ".join(sentence(rng, x, 30) for x in parts)]))
    best = label_probabilities(word_scores(words, model.weights), words.first, model.moves).argmax(axis=1)
    assert np.mean(best == np.repeat([model.languages.index(x) for x in parts], 30)) > 0.95


def test_held_out_texts_and_odd_ones(make_docs, model):
    rng = random.Random(4)
    langs = {i: rng.choice(list(ENDINGS)) for i in range(200)}
    odd = [(900, None), (901, ""), (902, "12 – 34 €"), (None, sentence(rng, "de", 20)), (903, sentence(rng, "es", 9000))]
    docs = make_docs([(i, sentence(rng, x, 25)) for i, x in langs.items()] + odd)
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert np.mean([got[i].lang_pred == x for i, x in langs.items()]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902, None, 903)] == [UNKNOWN] * 3 + ["de", "es"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_documents_without_language_go(spark, make_docs):
    rng = random.Random(6)
    lang = {i: ("de", "en")[i % 2] for i in range(60)}
    docs = make_docs([(i, sentence(rng, x, 40)) for i, x in lang.items()] + [(99, "1 2 3"), (98, None)], lang=lang)
    kept = identified_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(lang)
    assert fit_model(make_docs([])).languages == []
    assert identified_documents(make_docs([(1, "abc")])).collect() == []
    assert identify(make_docs([]), Model([], np.zeros((1, 0)), np.zeros((0, 0)))).collect() == []
