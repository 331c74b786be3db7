"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from its features: its prefixes and suffixes, its byte trigrams and the word itself. Learned transitions say how
readily text changes language. Forward-backward turns both into the probability of each
language at each word, so text that switches languages is labelled word by word. A document's
language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents, mix64, slices, unused_name, utf8, word_bounds

UNKNOWN = "und"
# Rows of the weight table. Features share a row only if their hashes collide.
FEATURES = 1 << 18
# Chains are cut after this many words, so that one very long text does not hold up a batch.
CHAIN = 1024
# The model is fitted on the whole texts of at most this many documents of each language.
FIT_DOCUMENTS = 200

# ASCII letters and all bytes of other characters
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature row x language
    moves: np.ndarray  # score of going from one language to another


class Words(NamedTuple):
    """The words of a batch of texts: feature rows of each, and the first word of each text."""

    affixes: np.ndarray  # word x feature: prefixes, suffixes and the word itself
    trigrams: np.ndarray  # feature row of every trigram, word by word
    trigram_ends: np.ndarray
    first: np.ndarray


def _row(kind: int, value: np.ndarray) -> np.ndarray:
    return (mix64(value * np.uint64(16) + np.uint64(kind)) % np.uint64(FEATURES)).astype(np.int32)


def read_words(texts: pa.Array) -> Words:
    """Letter runs of ``texts``, A-Z in lower case, with their features."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(IS_LETTER[data], offsets)
    padded = np.concatenate([LOWER[data], np.zeros(3, dtype=np.uint64)])
    lengths = ends - starts

    def gram(at: np.ndarray, n: int) -> np.ndarray:
        value = np.zeros(len(at), dtype=np.uint64)
        for i in range(n):
            value = value << np.uint64(8) | padded[at + i]
        return value

    affixes = []
    for n in (2, 3, 4):
        within = np.minimum(lengths, n)
        for kind, at in ((n, starts), (n + 4, ends - within)):
            value = gram(at, n) >> (np.uint64(8) * (n - within).astype(np.uint64))
            affixes.append(_row(kind, value))
    # bytes of each word, summed with odd powers, tell words apart for the lexicon
    counts = np.maximum(lengths, 1)
    begins = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(begins, counts)
    at = within + np.repeat(starts, counts)
    powers = np.cumprod(np.full(int(counts.max(initial=1)), 0x9E3779B97F4A7C15, dtype=np.uint64))
    terms = mix64(padded[at]) * powers[within]
    affixes.append(_row(9, np.add.reduceat(terms, begins)) if len(starts) else np.zeros(0, dtype=np.int32))
    trigrams = _row(10, gram(at, 3) * (within < np.repeat(np.maximum(lengths - 2, 1), counts)))
    return Words(np.stack(affixes, axis=1), trigrams, np.append(begins, len(at)), first)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of every word for every language: the sum of its features' weights."""
    if not len(words.affixes):
        return np.zeros((0, weights.shape[1]), dtype=np.float32)
    scores = np.add.reduceat(weights[words.trigrams], words.trigram_ends[:-1], axis=0)
    for column in words.affixes.T:
        scores += weights[column]
    return scores


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What comes before, at and after each word says about its label, each up to a factor.

    ``first`` has the first word of every chain, plus the end. The product of all three is the
    chance of each label. All chains advance together, one word per step, the longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    emit = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True, initial=-np.inf), -30)).astype(np.float32)
    step = np.exp(moves).astype(np.float32)
    before, after = np.ones_like(emit), np.ones_like(emit)
    for t in range(1, len(live)):
        at = starts[: live[t]] + t
        now = (before[at - 1] * emit[at - 1]) @ step
        before[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = starts[: live[t]] + t
        now = (after[at] * emit[at]) @ step.T
        after[at - 1] = now / now.sum(axis=1, keepdims=True)
    return before, emit, after


def label_probabilities(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of each label at each word."""
    before, emit, after = forward_backward(scores, first, moves)
    chance = before * emit * after
    return chance / np.maximum(chance.sum(axis=1, keepdims=True), 1e-30)


def fit(texts: list[str], labels: list[str], passes: int = 6, seed: int = 0) -> Model:
    """Learn feature weights and transitions from whole texts that have one language each.

    Single-language texts say nothing about switching, so the training chains are made of short stretches
    from random texts. The gradient of the chain likelihood is what the labels have minus what
    forward-backward expects.
    """
    languages = sorted(set(labels))
    words = read_words(pa.array(texts, pa.string()))
    count = len(languages)
    weights, moves = np.zeros((FEATURES, count), dtype=np.float32), np.zeros((count, count), dtype=np.float32)
    if count < 2:
        return Model(languages, weights, moves)
    rng = np.random.default_rng(seed)
    cuts = [np.arange(a, b, 25) for a, b in zip(words.first[:-1], words.first[1:])]
    begin = np.concatenate(cuts).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(c) for c in cuts])
    stop = np.minimum(begin + 25, words.first[1:][text])
    label = np.array([languages.index(x) for x in labels])[text]
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(passes):
        for part in np.array_split(rng.permutation(len(begin)), max(1, len(begin) // 256)):
            at = np.concatenate([np.arange(begin[i], stop[i]) for i in part])
            true = np.repeat(label[part], (stop - begin)[part])
            batch = _take(words, at)
            first = np.append(np.arange(0, len(at), 100), len(at))
            scores = word_scores(batch, weights)
            before, emit, after = forward_backward(scores, first, moves)
            chance = before * emit * after
            chance /= chance.sum(axis=1, keepdims=True)
            wrong = np.eye(count, dtype=np.float32)[true] - chance
            gradient = np.zeros_like(weights)
            for column in batch.affixes.T:
                np.add.at(gradient, column, wrong)
            np.add.at(gradient, batch.trigrams, np.repeat(wrong, np.diff(batch.trigram_ends), axis=0))
            squares += gradient**2
            weights += 0.2 * gradient / np.sqrt(squares)
            inner = np.setdiff1d(np.arange(1, len(at)), first)
            seen = np.zeros_like(moves)
            np.add.at(seen, (true[inner - 1], true[inner]), 1)
            here, there = (before * emit)[inner - 1], (emit * after)[inner]
            joint = here[:, :, None] * np.exp(moves) * there[:, None, :]
            move = seen - (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            move_squares += move**2
            moves += 0.2 * move / np.sqrt(move_squares)
    return Model(languages, weights, moves)


def _take(words: Words, at: np.ndarray) -> Words:
    begin, end = words.trigram_ends[at], words.trigram_ends[at + 1]
    rows = np.concatenate([np.arange(a, b) for a, b in zip(begin, end)])
    return Words(words.affixes[at], words.trigrams[rows], np.append(0, np.cumsum(end - begin)), np.array([0, len(at)]))


def fit_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model of the languages in ``lang``, from a bounded sample of ``labelled`` rows.

    Of each language, the documents fall into ``FIT_DOCUMENTS`` cells by a hash of their ids, and the first of each cell
    is taken. Only ids and languages are read to choose them. Of rows that share a chosen id and language, one teaches. Rows with a NULL id, text or language
    teach nothing.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(text).alias("t"), F.col(lang).alias("l")).dropna()
    place = F.xxhash64("id")
    cell = F.pmod(place, F.lit(FIT_DOCUMENTS)).alias("cell")
    chosen = rows.groupBy("l", cell).agg(F.min(F.struct(place.alias("h"), "id")).alias("m")).select("l", "m.id")
    sample = rows.join(F.broadcast(chosen), ["l", "id"]).groupBy("l", "id").agg(F.min("t").alias("t"))
    found = sorted((r.l, r.t) for r in sample.collect())
    return fit([t for _, t in found], [x for x, _ in found])


def _languages(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the words."""
    words = read_words(texts)
    n = len(words.affixes)
    chains = np.unique(np.concatenate([words.first, *(np.arange(a, b, CHAIN) for a, b in zip(words.first[:-1], words.first[1:]) if b - a > CHAIN)]))
    chance = label_probabilities(word_scores(words, model.weights), np.unique(np.append(chains, n)), model.moves)
    total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=np.float64)])
    share = total[words.first[1:]] - total[words.first[:-1]]
    share /= np.maximum(np.diff(words.first), 1)[:, None]
    best = share.argmax(axis=1)
    return [model.languages[b] for b in best], np.clip(share[np.arange(len(best)), best], 0, 1)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` per row: the language with most of the text, and its share.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if the model
    knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            texts = part.column(1)
            if model.languages:
                langs, scores = _languages(texts, model)
            else:
                langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            letters = [t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            langs = [x if ok else UNKNOWN for x, ok in zip(langs, letters)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(langs, pa.string()), pa.array(np.where(letters, scores, 0.0))], ["k", "lang_pred", "score"]
            )

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, "k bigint, lang_pred string, score double").withColumnRenamed("k", key)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that has not seen the held-out quarter."""
    docs = documents(spark, data_dir)
    predicted = identify(docs, fit_model(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def held_out():
    """Whether a document is in the quarter, by a checksum of its id, that the fit does not see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


# Documents whose main language has a smaller share than this are mixed or no language.
LEAST_SHARE = 0.35


def identified_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in an identified language; text without letters or without a main language goes."""
    predicted = identify(docs, fit_model(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    kept = unused_name(docs, "_id")
    keep = predicted.select(F.col("doc_id").alias(kept)).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi")
