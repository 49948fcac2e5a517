"""Importance resampling: draw the documents that most resemble a target collection.

Every run of one or two words is hashed into a bucket. How much more frequent a bucket is in the target than in
the whole corpus is its gain, and a document's weight is the mean gain of its runs. Weights plus
Gumbel noise are ranked, which draws documents without replacement in proportion to the
exponential of their weights. The noise comes from a hash of the identifier, so a draw can be repeated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletwise.llm import storage

BUCKETS = 10_000
RUN = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7

#: ASCII letters and digits and all bytes of longer characters belong to words; A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _spans(run: int) -> regex.Pattern[bytes]:
    """Matches at each word's start: group k + 1 ends where a run of k more words does."""
    more = b""
    for _ in range(run - 1):
        more = b"(?:( [^ ]++)" + more + b")?"
    return regex.compile(b"(?<![^ ])([^ ]++)" + more)


def run_buckets(text: str | None, spans: regex.Pattern[bytes], buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """The number of words, and the bucket of every run of neighbouring words that ``spans`` describes."""
    line = b" ".join((text or "").encode().translate(_FOLD).split())  # a single space between words
    words, found = 0, []
    for match in spans.finditer(line, overlapped=True):
        words += 1
        start = match.start()
        for group in range(1, spans.groups + 1):
            end = match.end(group)
            if end < 0:
                break
            found.append(zlib.crc32(line[start:end]) % buckets)
    return words, found


def hashed_runs(rows: DataFrame, identifier: str, text: str = "text", run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """Each row's ``id``, ``n_words``, ``n_features`` and ``features`` (buckets as packed 32-bit integers)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = _spans(run)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                found = [run_buckets(t.as_py(), spans, buckets) for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array([n for n, _ in found], pa.int64()),
                                       pa.array([len(f) for _, f in found], pa.int64()),
                                       pa.array([np.array(f, np.uint32).tobytes() for _, f in found], pa.binary())],
                                      names=["id", "n_words", "n_features", "features"])

    plain = rows.select(F.col(identifier).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(hashed, "id long, n_words long, n_features long, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows; at most ``buckets`` numbers leave a task or reach Spark's driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), np.uint32), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in rows.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus, rounded down."""
    b, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + b) / ((s + 1) * (t_all + b))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(identifier: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the identifier."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identifier.cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))


def ranked(scored: DataFrame, eligible: Column, percent: int = PERCENT) -> DataFrame:
    """Add ``rank``: 1, 2, 3... over the ``percent`` highest scores of eligible rows, null elsewhere.

    Rows are never sorted in one place: whole scores differ by the noise, so each holds a small share of
    the rows, and only the number of rows per score is added up over all of them.
    """
    rows = scored.withColumn("_in", F.coalesce(eligible, F.lit(False)))
    sizes = rows.where("_in").groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    # one row per whole score: tens of thousands at most, as gains and noise are bounded logarithms
    starts = sizes.select("score", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
                          F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    place = F.row_number().over(Window.partitionBy("score", "_in").orderBy(F.asc_nulls_last("doc_id"), "n_features"))
    out = rows.withColumn("_place", place).join(F.broadcast(starts), "score", "left")
    rank = F.col("_above") + F.col("_place")
    return (out.withColumn("rank", F.when(F.col("_in") & (rank <= F.col("_drawn")), rank).cast("long"))
            .drop("_in", "_place", "_above", "_drawn"))


def resampled(docs: DataFrame, target: DataFrame, identifier: str = "doc_id", text: str = "text", percent: int = PERCENT,
              min_words: int = MIN_WORDS, run: int = RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw ``percent`` of them.

    Returns a row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).
    Null and empty texts have no runs and weigh 0. Documents of fewer than ``min_words`` words are scored but never
    drawn. Ties go to the smaller identifier, a null one last; repeated rows are drawn one by one. With an empty
    target the weights only tell common from rare wording. Other columns are not read.
    """
    features = storage.stored(hashed_runs(docs, identifier, text, run, buckets), "word-runs")
    wanted = hashed_runs(target.select(F.lit(0).alias("id"), text), "id", text, run, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_py(), np.uint32) for value in batch.column(3)]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.record_batch([*batch.columns[:3], pa.array(weights, pa.int64())],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    weights = features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    scored = storage.stored(weights.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "weights")
    return ranked(scored, F.col("n_words") >= min_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents by their likeness to the ``benchmark`` table."""
    return resampled(storage.read(spark, folder), storage.read(spark, folder, "benchmark"))
