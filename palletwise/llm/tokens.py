"""Token ids of whole texts, with the ids of each distinct chunk between spaces kept in a cache.

Neither tokenizer merges anything across a single space, so a text's ids are its chunks' ids in a
row. Arrow finds the distinct chunks of many texts at once; only new ones reach the tokenizer.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

#: Chunks kept by a worker, and the length up to which they are; beyond the number the cache starts afresh.
#: A worker outlives its tasks, and so does this memory: about 50 MB at most.
CACHED = 250_000
SHORT = 60
#: Bytes of text whose chunks are looked up together.
SLICE_BYTES = 2 << 20
#: New chunks that are tokenised at once; each takes about a kilobyte until its ids are copied.
RUN = 5_000
IDS = np.dtype("<u4")


class ChunkCache(dict):
    """Maps a chunk to its ids as little-endian bytes; ``encode`` does so for a list of new chunks."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode

    def ids(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts in a row, cut before the bytes where ``cuts`` holds; and each text's bounds in them."""
        cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
        edges = np.append(np.flatnonzero(cuts), len(data))
        coded = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        known = list(map(self.get, chunks))
        new = [k for k, ids in enumerate(known) if ids is None]
        for k, ids in zip(new, self.encode([chunks[k] for k in new])):
            known[k] = ids
            if len(chunks[k]) <= SHORT:
                self[chunks[k]] = ids
        if len(self) > CACHED:
            self.clear()
        joined, ends = taken(pa.array(known, pa.large_binary()), coded.indices)
        return joined.view(IDS), ends[np.searchsorted(edges, offsets)] // IDS.itemsize


def taken(values: pa.LargeBinaryArray, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the values at ``places`` in a row, and their bounds."""
    if not len(places):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, joined = values.take(places).buffers()
    ends = np.frombuffer(ends, np.int64)[:len(places) + 1]
    return np.frombuffer(joined, np.uint8)[:ends[-1]] if ends[-1] else np.zeros(0, np.uint8), ends


_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("\n")] = ord(" ")
_LOWER = _PLAIN.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32


class WordCodec:
    """Ids by a ``tokenizers`` definition whose normaliser lowers letters and drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.cache = ChunkCache(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        # a full stop or comma after a word is a token of its own, so the word is looked up without it
        stems = [c[:-1] if c[-1:] in (".", ",") and c[-2:-1].isalnum() else c for c in chunks]
        marks = [c[len(s):] for c, s in zip(chunks, stems)]
        known = {s: self.cache.get(s) for s in [*stems, *marks]}
        mixed = []
        for stem, ids in known.items():
            if ids is None:
                word = stem.removeprefix(" ")
                if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                    # nothing to normalise or to cut: the merges alone decide
                    name = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                    known[stem] = np.array([t.id for t in self.merges.tokenize(name)], IDS).tobytes()
                else:
                    mixed.append(stem)
        for k in range(0, len(mixed), RUN):
            coded = self.tokenizer.encode_batch(mixed[k:k + RUN], add_special_tokens=False)
            known.update((s, np.array(e.ids, IDS).tobytes()) for s, e in zip(mixed[k:k + RUN], coded))
        return [known[s] + known[m] for s, m in zip(stems, marks)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, given as UTF-8 in a row, and each text's bounds in them."""
        # names of special tokens are told by their case
        data = (_PLAIN if b"<|" in data.tobytes() else _LOWER)[data]
        return self.cache.ids(data, offsets, data == ord(" "))


@lru_cache(maxsize=1)
def word_codec(definition: str) -> WordCodec:
    """The codec that all tasks of a worker share."""
    return WordCodec(definition)


#: How the rank files' texts are cut into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited string."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model with the same ids and merges as a byte-level rank table.

    Each token's bytes are written as letters, and its score is the negative rank, so the pair that
    ranks first merges first. The normaliser changes nothing. An unknown piece follows the last id.
    """
    letters = byte_letters()
    pieces = [b""] * len(ranks)
    for token, rank in ranks.items():
        name = "".join(letters[b] for b in token).encode()
        pieces[rank] = _field(1, _field(1, name) + _field(2, float(-rank)) + _field(3, 1))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(ranks)) + _field(41, 2**64 - 1) + _field(42, 2**64 - 1)
                     + _field(43, 2**64 - 1))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


def read_ranks(lines: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


#: Bytes that surely do not begin a white-space character.
_VISIBLE = np.arange(256) > 0x20
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class ByteCodec:
    """Byte-level BPE ids of texts, and the bytes of ids."""

    def __init__(self, lines: str, pattern: str = SPLIT):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.ranks = read_ranks(lines)
        self.split = regex.compile(pattern)
        self.model = SentencePieceProcessor(model_proto=piece_model(self.ranks))
        self.letters = dict(enumerate(byte_letters()))
        back = {letter: byte for byte, letter in self.letters.items()}
        self.bytes_of = pa.array([bytes(back[c] for c in self.model.id_to_piece(i)) for i in range(len(self.ranks))],
                                 pa.large_binary())
        self.cache = ChunkCache(self._encode)

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are cut into pre-tokens each for itself."""
        cut = [[p.encode() for p in self.split.findall(t)] for t in texts]
        known = {p: self.ranks.get(p) for row in cut for p in row}
        new = [p for p, rank in known.items() if rank is None]
        coded = self.model.encode([p.decode("latin-1").translate(self.letters) for p in new], num_threads=1)
        known = {p: np.array([rank], IDS).tobytes() for p, rank in known.items() if rank is not None}
        known.update((p, np.array(ids, IDS).tobytes()) for p, ids in zip(new, coded))
        return [b"".join(map(known.__getitem__, row)) for row in cut]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, given as UTF-8 in a row, and each text's bounds in them."""
        # a space belongs to what follows it, unless that is white space or the text's end
        cuts = data == ord(" ")
        cuts[:-1] &= _VISIBLE[data[1:]]
        cuts[offsets[1:][offsets[1:] > 0] - 1] = False
        return self.cache.ids(data, offsets, cuts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and each id's bounds in them."""
        return taken(self.bytes_of, pa.array(ids))


@lru_cache(maxsize=1)
def byte_codec(lines: str) -> ByteCodec:
    """The codec that all tasks of a worker share."""
    return ByteCodec(lines)
