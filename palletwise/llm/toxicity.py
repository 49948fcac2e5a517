"""Toxic documents by a subsequence string kernel with Nyström landmarks and a linear SVM.

Two words are alike as far as they share gapped letter triples: letters in the same order with up
to two others in between, each gap halving the weight. So inflected, compounded and padded
insults ("i-d-i-o-t", "idxiot") stay close to the plain one. Two marks before each word count as letters, so
a stem at its start weighs more than the same letters further in. A document is described by how much of each
landmark word its closest word contains. Landmarks are the stems that speak most for toxic
documents in the labelled sample. The Nyström map turns these kernel values into features; with the
largest of them, which tells that any insult occurs at all, they train a calibrated squared-hinge SVM.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage, words

LANDMARKS = 64
#: Labelled documents used for training at most; a bounded sample is enough for so few weights.
SAMPLE = 20_000
THRESHOLD = 0.3
#: Kernel values below this share of a landmark are chance, and count as nothing.
FLOOR = 0.6
#: Lengths of stems that may become landmarks.
STEMS = range(4, 11)
#: Texts whose stems are counted together, in memory; sums over all of them follow.
COUNTED = 500
#: Landmarks stand more often in toxic texts than chance explains, by this many standard errors.
SIGNIFICANT = 5
_GAPS = [(a, b, 0.5 ** (b - 2)) for a in range(1, 4) for b in range(a + 1, 5)]

# a-z, then five classes for the trailing bytes of other letters; 31 marks a word's start, 255 is anything else
_START = 31
_LETTER = np.full(256, 255, np.uint8)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(26)
_LETTER[0x80:0xC0] = 26 + np.arange(64) % 5


class Model(NamedTuple):
    """``triples`` holds each landmark's share per letter triple; score = logistic of a linear function."""

    triples: np.ndarray
    weights: np.ndarray
    largest: float
    bias: float

    def margin(self, shares: np.ndarray) -> np.ndarray:
        return shares @ self.weights + shares.max(axis=1, initial=0) * self.largest + self.bias


#: Scores every text 0, where there is nothing to learn from.
UNTRAINED = Model(np.zeros((1 << 15, 1), np.float32), np.zeros(1), 0.0, -30.0)


class Vocabulary(NamedTuple):
    """The distinct words of a run of texts: letters in a row, their bounds, and each text's words."""

    letters: np.ndarray
    bounds: np.ndarray
    found: words.Words
    first: np.ndarray
    number: np.ndarray


def _vocabulary(data: np.ndarray, offsets: np.ndarray) -> Vocabulary:
    found = words.split_words(data, offsets)
    _, first, number = np.unique(words.word_hashes(found), return_index=True, return_inverse=True)
    starts, lengths = found.starts[first] - 2, (found.ends - found.starts)[first] + 2
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
    own = _LETTER[data[np.maximum(at, 0)]]
    own[bounds[:-1]] = own[bounds[:-1] + 1] = _START
    letter = own < 255
    return Vocabulary(own[letter], np.concatenate([[0], np.cumsum(letter)])[bounds], found, first, number)


def _triples(letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: the word of each triple, the triple's number, and the weight."""
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    code = letters.astype(np.int32)
    for a, b, weight in _GAPS:
        n = max(0, len(code) - b)
        inside = word[:n] == word[b:]
        yield word[:n][inside], (code[:n] << 10 | code[a:a + n] << 5 | code[b:])[inside], weight


def _alike(triples: np.ndarray, letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that contain enough of any landmark, and how much they contain of each (0 to 1)."""
    # no landmark can have more of a word than each of its triples has at most of any landmark
    most = triples.max(axis=1)
    parts = [(w, c, g) for w, c, g in _triples(letters, bounds)]
    reach = sum(np.bincount(w, most[c] * g, minlength=len(bounds) - 1) for w, c, g in parts)
    close = reach >= FLOOR - 1e-6
    parts = [(w[hit], c[hit], g) for w, c, g in parts for hit in [close[w] & (most[c] > 0)]]
    word = np.concatenate([p[0] for p in parts])
    shares = np.concatenate([triples[c] * np.float32(g) for _, c, g in parts])
    order = np.argsort(word, kind="stable")
    word = word[order]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    if not len(starts):
        return starts, np.zeros((0, triples.shape[1]), np.float32)
    total = np.minimum(np.add.reduceat(shares[order], starts, axis=0), 1)
    total[total < FLOOR] = 0
    some = total.any(axis=1)
    return word[starts][some], total[some]


def features(triples: np.ndarray, column: pa.Array) -> np.ndarray:
    """For each text, the largest share of each landmark that one of its words contains."""
    out = np.zeros((len(column), triples.shape[1]), np.float32)
    for row, _, data, offsets in words.text_slices(column):
        v = _vocabulary(data, offsets)
        which, shares = _alike(triples, v.letters, v.bounds)
        place = np.full(len(v.first), -1)
        place[which] = np.arange(len(which))
        hit = np.flatnonzero(place[v.number] >= 0)
        text = np.searchsorted(v.found.bounds, hit, "right") - 1
        np.maximum.at(out, row + text, shares[place[v.number[hit]]])
    return out


def _letters(stem: str) -> np.ndarray:
    own = _LETTER[np.frombuffer(stem.encode(), np.uint8)]
    return np.concatenate([[_START, _START], own[own < 255]]).astype(np.uint8)


def _landmark_triples(chosen: list[str]) -> np.ndarray:
    """A column per landmark: the kernel's weights, divided by the landmark's kernel with itself."""
    out = np.zeros((1 << 15, len(chosen)), np.float32)
    for k, word in enumerate(chosen):
        letters = _letters(word)
        for _, codes, weight in _triples(letters, np.array([0, len(letters)])):
            np.add.at(out[:, k], codes, weight)
        out[:, k] /= max((out[:, k] ** 2).sum(), 1e-9)
    return out


def _pick(candidates: list[tuple[str, float]], most: int) -> list[str]:
    """Take the strongest stems that no landmark taken before covers well, extends or starts."""
    chosen: list[str] = []
    table = np.zeros((1 << 15, 0), np.float32)
    for word, _ in sorted(candidates, key=lambda c: (-c[1], -len(c[0]), c[0])):
        letters = _letters(word)
        if len(letters) < 6 or len(chosen) == most or any(c.startswith(word) or word.startswith(c) for c in chosen):
            continue
        if chosen and (shares := _alike(table, letters, np.array([0, len(letters)]))[1]).size and shares.max() > 0.9:
            continue
        chosen.append(word)
        table = np.hstack([table, _landmark_triples([word])])
    return chosen


def _once(known: DataFrame) -> DataFrame:
    """One text of each group of copies. Otherwise all words of a toxic text that was copied often would look like insults.

    Copies share most runs of five words, so nearly always the smallest or the greatest hash of all their runs.
    """
    found = F.split(F.coalesce("text", F.lit("")), r"\s+")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 5)))
    ends = F.transform(F.transform(F.array(found), runs), lambda h: F.struct(F.array_min(h).alias("least"), F.array_max(h).alias("most")))[0]
    marked = known.withColumn("_ends", ends).select("*", "_ends.*").drop("_ends")
    return marked.dropDuplicates(["toxic", "least"]).dropDuplicates(["toxic", "most"]).drop("least", "most")


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of each run of ``COUNTED`` a word with the given start stands."""
    for batch in (b.slice(k, COUNTED) for b in batches for k in range(0, len(b), COUNTED)):
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = {w.strip(".,;:!?\"'()").lower() for w in (text or "").split() if len(w) < 40}
            counts[toxic].update({w[:k] for w in found for k in STEMS if len(w) >= k})
        if found := [*counts[0].keys() | counts[1].keys()]:
            yield pa.record_batch([pa.array(found, pa.string()), pa.array([counts[1][w] for w in found], pa.int64()),
                                   pa.array([counts[0][w] for w in found], pa.int64())], names=["word", "toxic", "clean"])


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights and bias of a squared-hinge SVM, by Newton steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y, 1.0, -1.0)
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)) * len(y) * cost
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        near = sign * (x @ w) < 1
        weighted = x[near] * share[near, None]
        new = np.linalg.solve(ridge + weighted.T @ x[near], weighted.T @ sign[near])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def _calibrated(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margins to probabilities (Platt's targets)."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    x = np.stack([margin, np.ones(len(y))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, identifier: str = "doc_id", text: str = "text") -> Model:
    """Learn from the labelled documents; ``labels`` has the identifier and ``toxic`` (0 or 1).

    Of more than ``SAMPLE`` labels, those with the smallest hash of the identifier are used. Without examples of both
    classes every text scores 0.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1)).select(F.col(identifier).alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(SAMPLE))
    known = storage.stored(docs.join(F.broadcast(sample), docs[identifier] == F.col("_id"))
                           .select(F.col("_toxic").alias("toxic"), docs[text].cast("string").alias("text")), "labelled")
    distinct = _once(known)
    n = {r.toxic: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return UNTRAINED
    counts = (distinct.mapInArrow(_words_by_label, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    gap = F.col("toxic") / n[1] - F.col("clean") / n[0]
    share = (F.col("toxic") + F.col("clean") + 1) / (n[0] + n[1])
    errors = gap / F.sqrt(share * (1 / n[1] + 1 / n[0]))
    best = counts.where("toxic > 1").select("word", errors.alias("weight")).orderBy(F.desc("weight"), F.desc(F.length("word")), "word").limit(40 * LANDMARKS)
    found = [tuple(r) for r in best.collect()]
    chosen = _pick([r for r in found if r[1] >= SIGNIFICANT] or found[:5], LANDMARKS)
    if not chosen:
        return UNTRAINED
    triples = _landmark_triples(chosen)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(list(features(triples, batch.column(1))), pa.list_(pa.float32()))],
                                  names=["toxic", "shares"])

    rows = known.mapInArrow(describe, "toxic int, shares array<float>").toPandas()
    x, y = np.array(rows.shares.tolist(), float), rows.toxic.to_numpy() == 1
    # Nyström: kernel values against the landmarks, times the inverse root of the landmarks' own kernel
    own = _landmark_triples(chosen)
    kernel = own.T @ own
    size = np.sqrt(np.diag(kernel))
    values, vectors = np.linalg.eigh(kernel / np.outer(size, size))
    root = vectors @ np.diag(np.maximum(values, 0.05) ** -0.5) @ vectors.T
    *mapped, largest, bias = _svm(np.hstack([x @ root, x.max(axis=1, keepdims=True)]), y)
    model = Model(triples, root @ mapped, largest, bias)
    slope, shift = _calibrated(model.margin(x), y)
    return Model(triples, slope * model.weights, slope * largest, slope * bias + shift)


def score(model: Model, text: Column) -> Column:
    """The probability that each text is toxic. Null and empty texts get that of a text without words."""
    held = model  # a few megabytes, of a fixed size

    @F.arrow_udf("double")
    def toxic(column: pa.Array) -> pa.Array:
        linear = held.margin(features(held.triples, column))
        return pa.array(1 / (1 + np.exp(-np.clip(linear, -30, 30))), pa.float64())

    return toxic(text.cast("string"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of a held-out quarter."""
    docs, labels = storage.read(spark, folder), storage.read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(model, F.col("text")).alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
