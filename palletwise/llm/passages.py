"""Passages that many documents share, found by their lines.

A passage is a run of several lines, or one long line. Each pair of neighbouring lines and each long line gets a digest of
its exact bytes, with the blank lines inside it. Any run of lines that two places share consists of pairs that they share,
so it is found from its first line to its last, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage, words

#: A single line counts as a passage from this many words on, or from this many bytes on.
LONG_WORDS = 50
LONG_LINE = 300
_LINE_END = np.zeros(256, bool)
_LINE_END[ord("\n")] = True
_PARTS = "key long, doc_id long, digest_a long, digest_b long, first int, last int"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring lines with any text, and long lines. Lines are numbered as ``split(text, '\\n')`` does."""
    for batch in batches:
        for row, _, data, offsets in words.text_slices(batch.column(2)):
            lines = words.split_words(data, offsets, _LINE_END)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.bounds))
            breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
            number = (breaks[lines.starts] - breaks[offsets[text]]).astype(np.int32)
            starts = words.split_words(data, offsets).starts
            n_words = np.searchsorted(starts, lines.ends) - np.searchsorted(starts, lines.starts)
            long = np.flatnonzero((n_words >= LONG_WORDS) | (lines.ends - lines.starts >= LONG_LINE))
            pairs = np.flatnonzero(text[:-1] == text[1:])
            first, last = np.concatenate([pairs, long]), np.concatenate([pairs + 1, long])
            if not len(first):
                continue
            view = memoryview(data)
            digests = np.frombuffer(b"".join(
                blake2b(view[s:e], digest_size=16).digest()
                for s, e in zip(lines.starts[first].tolist(), lines.ends[last].tolist())), np.int64).reshape(-1, 2)
            of = pa.array(row + text[first])
            yield pa.record_batch([
                batch.column(0).take(of), batch.column(1).take(of), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()),
                pa.array(number[first]), pa.array(number[last])], names=["key", "doc_id", "digest_a", "digest_b", "first", "last"])


def without_repeats(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove passages that an earlier document, or an earlier place of the same one, has too.

    The occurrence in the smallest ``doc_id`` stays, then the first in the text. Returns a row per input row: ``doc_id``,
    ``n_lines``, ``n_removed`` and ``text`` without the removed lines. Null texts stay null, with no lines. Rows
    that repeat both identifier and text count as one document and get the same result.
    """
    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    keyed = plain.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    parts = storage.stored(keyed.mapInArrow(_parts, _PARTS), "passages")
    digest = ["digest_a", "digest_b"]
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("of"), "key", "first", "last")
    repeated = parts.groupBy(*digest).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("origin")).where("n > 1")
    # a place that overlaps the first one is no second occurrence
    again = parts.join(repeated, digest).where("key <> origin.key or first > origin.last")
    # the list of repeats grows with the corpus, so it is never broadcast
    gone = again.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone"))

    lines = F.split("text", "\n")
    # the outer transform splits a text once for all its lines
    left = F.transform(F.array(lines), lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "gone"), lambda k: F.get(own, k)), "\n"))[0]
    return (keyed.join(gone.hint("merge"), "key", "left")
            .select("doc_id", F.coalesce(F.size(F.when(F.col("text").isNotNull(), lines)), F.lit(0)).alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that others have before them."""
    return without_repeats(storage.read(spark, folder))
