"""Byte-level BPE over a document table: encode every text, decode the ids again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage, tokens, words

RANKS = "byte_bpe_multi_50k.tiktoken"


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


def encoded(docs: DataFrame, ranks: str, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode texts by the rank file ``ranks``.

    Returns a row per input row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers) and
    ``decoded`` (bytes, equal to the text's UTF-8). A null text is an empty one without tokens.
    """
    with open(ranks, encoding="ascii") as file:  # the vocabulary has a fixed size, below 1 MB
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokens.byte_codec(lines.value)
        for batch in batches:
            for a, b, data, offsets in words.text_slices(batch.column(1), tokens.SLICE_BYTES):
                ids, bounds = codec.encode(data, offsets)
                decoded, ends = codec.decode(ids)
                yield pa.record_batch([batch.column(0)[a:b], pa.array(np.diff(bounds)),
                                       _binary(ids, bounds * ids.itemsize), _binary(decoded, ends[bounds])],
                                      names=["doc_id", "n_tokens", "ids", "decoded"])

    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(code, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes of all documents."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return encoded(storage.read(spark, folder), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
