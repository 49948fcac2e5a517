"""Quality counts against a plain version, and the verdict on made-up good and bad texts."""

import os
import re

import pytest
from pyspark.sql import functions as F

from palletwise.llm import quality, storage

ODD = [None, "", " \n\t", "one", "a b\na b\n \n\na b ", "x # y *** <b>", "w " * 5000, "a b c d e f g h " * 2 + "é", "\x0b\x0c a\x85b\r\nc"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    odd = spark.createDataFrame([(5000 + i if i else None, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs = storage.read(spark, folder).select("doc_id", "text").unionByName(odd).selectExpr("*", "'x' as score")
    labels = storage.read(spark, folder, "labels")
    got = {r.doc_id: r for r in quality.measured(docs, labels.where("quality = 1")).collect()}
    assert len(got) == 1000 + len(ODD)
    for r in docs.collect():
        g = got[r.doc_id]
        n, chars, symbols, lines, again = want = plain(r.text)
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == want, r.doc_id
        assert g.base_failed == (n < 20 or 100 * again > 30 * n) and not (g.kept and g.base_failed)
    good = [got[r.doc_id] for r in labels.where("quality = 1").collect() if r.doc_id in got]
    assert sum(not g.kept and not g.base_failed for g in good) <= 0.01 * len(good) + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word%d " * 3 + " ".join(map(str, range(30))))], none.schema)
    assert quality.measured(none, none).collect() == []
    assert quality.measured(some, none).first().kept


def test_every_trusted_document_counts(spark):
    """Where all documents are trusted, no made-up word is likelier in trusted ones, however many there are."""
    n = 20_100
    docs = spark.range(n).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 20), k -> concat('w', pmod(xxhash64(id, k), 50)))) as text")
    assert quality.measured(docs, docs.select("doc_id")).agg(F.max(F.abs("score"))).first()[0] < 1e-9


@pytest.mark.parametrize("share", [0, 0.005, 0.5, 1])
def test_quantile(spark, share):
    rows = spark.range(1000).selectExpr("pmod(id * 7919, 613) / 7D as x").repartition(7)
    assert quality.quantile(rows, share) == rows.agg(F.percentile("x", F.lit(share))).first()[0]
    assert quality.quantile(rows.limit(0), share) is None


def test_held_out_poor_texts_are_dropped_more_often_than_good_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = storage.read(spark, folder, "labels").where("quality is not null")
    learnt = labels.where("quality = 1 and doc_id % 2 = 0")
    verdicts = quality.measured(storage.read(spark, folder), learnt).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    dropped = {r["quality"]: r["dropped"] for r in verdicts.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("dropped")).collect()}
    assert dropped[0] > 2 * dropped[1]
