from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablediff.llm.tokens import Counter, count_tokens, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
COUNTER = Counter(LIBRARY, whole_tokens(LIBRARY))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(["the", " ", "  ", "\n", "▁", "<s>", "</s>", "<unk>", "<0x0A>", "license", "\0", "　"])), max_size=12))
def test_counts_equal_the_library(parts):
    text = "".join(parts)
    assert COUNTER.count([text, text + " "]) == [len(LIBRARY.encode(text)), len(LIBRARY.encode(text + " "))]


@pytest.mark.parametrize("size", [0, 70_000])
def test_rows(make_docs, words, size):
    with open(PATH, "rb") as file:
        model = file.read()
    rows = [(1, None), (2, ""), (None, "é b"), (2, ""), (3, " ".join(words(size)))]
    got = count_tokens(make_docs(rows), model).collect()
    want = [(i, len((t or "").encode()), len(LIBRARY.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert count_tokens(make_docs([]), model).collect() == []
