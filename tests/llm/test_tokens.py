"""Token ids against the public tokenizer libraries, and packing against its own rules."""

import hashlib
import os
import random
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest

from palletwise.llm import byte_pairs, packing, storage, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the vocabulary files in TOKENIZER_DIR")

# made-up texts with awkward white space, scripts and lengths
ODD = [None, "", " ", "  a", "a  b   c\n\n d ", "it's we'll I'M", "x y  z", "é ́x Σας ΟΔΟΣ İ", "\x1c\x1d a\x85b",
       "日本語 テキスト 12345 ½²", "🙂🙂 a🙂", "a" * 30000, "ab " * 9000, "\r\n\t tab", "<|endoftext|> x", "don't\n'tis", "x \n"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = storage.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).select("text").collect()
    return ODD + [r.text for r in rows]


def frame(spark, texts):
    rows = [(i if i else None, t, 0, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int, ids string").repartition(4)


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(spark, texts):
    import tiktoken

    path = os.path.join(FOLDER, byte_pairs.RANKS)
    with open(path, encoding="ascii") as file:
        ranks = tokens.read_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.encoded(frame(spark, texts), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i or None]
        ids = known.encode_ordinary(text or "")
        assert np.frombuffer(row.ids, tokens.IDS).tolist() == ids, (i, text)
        assert row.n_tokens == len(ids) and bytes(row.decoded) == (text or "").encode()


def test_packing(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, packing.VOCABULARY)
    known = Tokenizer.from_file(path)
    texts = texts + texts[-50:]
    rows = packing.packed(frame(spark, texts), path).collect()
    of, places = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted(of[i or None], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in mine] == [
            (k, s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096].tobytes())) for k, s in enumerate(range(0, len(ids), 4096))]
    for place in places.values():
        place.sort()
        assert [p for p, _ in place] == [sum(n for _, n in place[:k]) for k in range(len(place))]
        assert sum(n for _, n in place) <= 4096
    assert len(places) <= 1 + 1.05 * sum(r.length for r in rows) / 4096


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 2, 9, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    rng, bins, used = random.Random(3), packing.BestFit(100, 8), defaultdict(int)
    for _ in range(5000):
        n = rng.randint(1, 100)
        number, offset = bins.place(n)
        assert used[number] == offset
        used[number] += n
        assert used[number] <= 100 and bins.open <= 8


def test_empty_tables(spark):
    none = frame(spark, [])
    assert byte_pairs.encoded(none, os.path.join(FOLDER, byte_pairs.RANKS)).collect() == []
    assert packing.packed(none, os.path.join(FOLDER, packing.VOCABULARY)).collect() == []


def test_a_worker_keeps_a_bounded_cache_of_chunks():
    cache = tokens.ChunkCache(lambda chunks: [b"\1\0\0\0" for _ in chunks])
    most = 0
    for k in range(6):
        text = "".join(f" {n:07d}" for n in range(k * 100_000, (k + 1) * 100_000)).encode()
        data = np.frombuffer(text, np.uint8)
        ids, bounds = cache.ids(data, np.array([0, len(data)]), data == ord(" "))
        assert len(ids) == bounds[-1] == 100_000
        most = max(most, sys.getsizeof(cache) + sum(sys.getsizeof(part) for entry in cache.items() for part in entry))
    assert most < 50 << 20
