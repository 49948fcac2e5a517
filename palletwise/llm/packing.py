"""Packing tokenised documents into training sequences by bounded-space best fit.

Documents are tokenised where they are read; only lengths and checksums travel further. They are
dealt out into blocks of about ``BLOCK`` pieces, each packed by one pass that keeps a fixed number of
sequences open. A bitset has a bit for each amount of free space that some open sequence has,
so the tightest fit is its lowest bit from the wanted length on. When too many are open, the
fullest closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage, tokens, words

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END = 1
OPEN = 512
BLOCK = 30_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Assigns lengths to numbered sequences of ``capacity``, at most ``most`` of them open."""

    def __init__(self, capacity: int = CAPACITY, most: int = OPEN):
        self.capacity, self.most = capacity, most
        self.free, self.open, self.made = 0, 0, 0
        self.at: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and its offset there."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            number, space = self.made, self.capacity
            self.made += 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.at.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        numbers = self.at[space]
        number = numbers.pop()
        if not numbers:
            self.free ^= 1 << space
        self.open -= 1
        return number


def pieces(docs: DataFrame, vocabulary: str, identifier: str = "doc_id", text: str = "text",
           capacity: int = CAPACITY) -> DataFrame:
    """Tokenise texts, end each with id 1, and cut those longer than ``capacity``."""
    with open(vocabulary, encoding="utf-8") as file:  # the vocabulary has a fixed size, below 2 MB
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokens.word_codec(definition.value)
        for batch in batches:
            for a, b, data, offsets in words.text_slices(batch.column(1), tokens.SLICE_BYTES):
                every, bounds = codec.encode(data, offsets)
                rows = []
                for doc, first, last in zip(batch.column(0)[a:b].to_pylist(), bounds[:-1], bounds[1:]):
                    ids = np.append(every[first:last], tokens.IDS.type(END))
                    rows += [(doc, k, start, len(part := ids[start:start + capacity]), zlib.crc32(part))
                             for k, start in enumerate(range(0, len(ids), capacity))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(cut, _PIECE)


def packed(docs: DataFrame, vocabulary: str, identifier: str = "doc_id", text: str = "text",
           capacity: int = CAPACITY) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence. Offsets leave no gap. A null or
    empty text is a piece of one token, its end. Repeated rows are packed each for itself.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, bins = None, None
        for batch in batches:
            rows = []
            for own, length in zip(batch.column(5).to_pylist(), batch.column(3).to_pylist()):
                if own != block:
                    block, bins = own, BestFit(capacity)
                number, offset = bins.place(length)
                rows.append((own << 32 | number, offset))
            if rows:
                yield pa.record_batch([*batch.columns[:5], *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                      names=[*batch.schema.names[:5], "sequence_id", "offset"])

    cut = storage.stored(pieces(docs, vocabulary, identifier, text, capacity), "pieces")
    blocks = 1 + cut.count() // BLOCK
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = (cut.withColumn("block", F.pmod(order, F.lit(blocks))).withColumn("order", F.xxhash64(order))
             .repartitionByRange(blocks, "block").sortWithinPartitions("block", "order", "doc_id", "piece"))
    return dealt.mapInArrow(fill, f"{_PIECE}, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packed(storage.read(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
