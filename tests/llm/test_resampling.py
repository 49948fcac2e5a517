"""Importance resampling against a plain version that keeps everything in dictionaries."""

import hashlib
import math
import re
import zlib
from collections import Counter

from palletwise.llm import resampling

ODD = [None, "", " .,-\n\t!", "one", "Two  words", "ß É\x7fa", "a-b_c", "x " * 30, "same text " * 15, "same text " * 15,
       "the long one " * 20_000, "don't STOP at 3.14 or 日本 語"]
TARGET = ["the quick brown fox jumps over the lazy dog", "same text again", None, ""]


def features(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(rows, target):
    found = [(i, *features(t)) for i, t in rows]
    corpus, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    scored = []
    for i, n, f in found:
        weight = math.floor(sum(map(gain, f)) / len(f)) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[:25 * len(able) // 100])}
    return Counter((*r[:4], ranks.get(id(r))) for r in scored)


def test_equals_plain_version(spark):
    vocabulary = "the quick brown fox jumps over a lazy dog while same text runs Again and again".split()
    texts = ODD + [" ".join(vocabulary[(i * k * k + k) % 15] for k in range(10 + i % 40)) for i in range(400)]
    rows = [(i if i != 5 else None, t) for i, t in enumerate(texts)] + [(60, texts[60])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as weight").repartition(7)
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, id int")
    got = Counter(map(tuple, resampling.resampled(docs, target).collect()))
    want = plain(rows, TARGET)
    assert got == want
    assert max(r[4] or 0 for r in got) == 25 * sum(features(t)[0] >= 20 for _, t in rows) // 100


def test_longer_runs_and_empty_tables(spark):
    words, found = resampling.run_buckets("A b c d", resampling._spans(3))
    runs = ["a", "a b", "a b c", "b", "b c", "b c d", "c", "c d", "d"]
    assert (words, found) == (4, [zlib.crc32(r.encode()) % 10000 for r in runs])
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resampled(none, none).collect() == []
    one = spark.createDataFrame([(1, "word " * 25)], none.schema)
    assert resampling.resampled(one, none).first().rank is None  # a quarter of one document is none
    assert resampling.resampled(one, none, percent=100).first().rank == 1
