"""Near-duplicate documents: minima of many universal hashes over word shingles, banded.

1. Each distinct set of five-word shingles becomes one node; a node keeps ``ROWS`` minima for each band.
2. Nodes that agree on all minima of a band meet in a bucket. There are so many bands that a pair at the
   wanted similarity misses every bucket with a probability of at most ``MISSED``.
3. Each bucket has a hub: the node that meets most others. Every member is compared with its hubs,
   which links most copies at once and gives each member's residue: its shingles that the hub lacks.
4. Two members of a bucket that are not both linked to the hub can only be similar if they share
   residue, or if both hold nearly nothing but the hub's shingles. Only such pairs are compared, first by
   signature and then on the full sets. So no step emits all pairs of a bucket, and no link is lost.
5. Links become components by large-star and small-star steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletwise.llm import components, copies, storage, words

SHINGLE = 5
ROWS = 5
MISSED = 1e-5
#: Signatures further below the threshold than this many standard errors rule a pair out.
ERRORS = 5

_random = np.random.default_rng(7)
_PLACES = _random.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_STAR = "a long, b long, linked boolean, common long, size long, residue array<long>"


def _bands(percent: int) -> int:
    """How many bands a pair of this similarity needs."""
    agree = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


@cache
def _hashes(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` hash functions."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], random.integers(0, 2**63, n, dtype=np.uint64)[:, None]


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in words.text_slices(column):
        found = words.split_words(data, offsets)
        hashes = words.word_hashes(found)
        n = max(0, len(hashes) - SHINGLE + 1)
        runs = words.mixed(sum((hashes[k:k + n] * _PLACES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            elif b > a:  # a short text is one shingle; its length keeps it apart from longer ones
                whole = (hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield words.mixed(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray, bands: int) -> np.ndarray:
    factors, shifts = _hashes(bands * ROWS)
    low = np.full(bands * ROWS, 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 1024):
        low = np.minimum(low, (factors * shingles[k:k + 1024] + shifts).min(axis=1))
    return low


def _sketched(bands: int):
    """Describe each text by its number of shingles, two sums over them, and its buckets."""
    order = np.arange(bands, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, buckets = [], [], []
            for shingles in _shingle_sets(batch.column(1)):
                low = _minima(shingles, bands)
                sizes.append(len(shingles))
                spread = words.mixed(shingles)
                sums.append((shingles.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)))
                buckets.append(words.mixed((low.reshape(bands, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
                                           + order))
            if not sizes:
                continue
            sums = np.array(sums, np.uint64).view(np.int64)
            keys = np.concatenate(buckets).view(np.int64)
            yield pa.record_batch([
                batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums[:, 0].copy()),
                pa.array(sums[:, 1].copy()),
                pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), pa.array(keys)),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _signed(bands: int):
    """Each text's signature and full shingle set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(_shingle_sets(batch.column(1)))
                signatures = [(_minima(s, bands) >> np.uint64(32)).astype(np.uint32).tobytes() for s in found]
                yield pa.record_batch([batch.column(0), pa.array(signatures, pa.binary()),
                                       pa.array([s.tobytes() for s in found], pa.binary())],
                                      names=["node", "signature", "shingles"])
    return sets


def _numbers(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in column]


def _compared(percent: int):
    """Compare members with their hub: is it a link, how many shingles are common, which are not."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, common, sizes, residues = [], [], [], []
            for hub, member in zip(*(_numbers(batch.column(k), np.uint64) for k in (4, 5))):
                rest = np.setdiff1d(member, hub, assume_unique=True)
                both = len(member) - len(rest)
                linked.append(100 * both >= percent * (len(hub) + len(rest)))
                common.append(both)
                sizes.append(len(member))
                residues.append(rest.view(np.int64))
            yield pa.record_batch([*batch.columns[:2], pa.array(linked, pa.bool_()), pa.array(common, pa.int64()),
                                   pa.array(sizes, pa.int64()), pa.array(residues, pa.list_(pa.int64()))],
                                  names=["a", "b", "linked", "common", "size", "residue"])
    return compare


def _similar(percent: int):
    """Keep the pairs whose signatures allow the wanted similarity and whose full sets have it."""
    part, n = percent / 100, _bands(percent) * ROWS
    least = n * part - ERRORS * (n * part * (1 - part)) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            signatures = zip(*(_numbers(batch.column(k), np.uint32) for k in (2, 3)))
            for (s, t), x, y in zip(signatures, *(_numbers(batch.column(k), np.uint64) for k in (4, 5))):
                both = len(np.intersect1d(x, y, assume_unique=True)) if (s == t).sum() >= least else 0
                good.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))
    return keep


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda k: sets.select(F.col("node").alias(k), F.col("signature").alias(f"sig_{k}"),
                                 F.col("shingles").alias(f"set_{k}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "sig_a", "sig_b", "set_a", "set_b")


def _open_pairs(stars: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs under one hub, in different components, that the hub's overlaps do not rule out."""
    known = stars.join(roots.withColumnRenamed("node", "b"), "b", "left").select(
        "a", "b", "linked", "common", "size", F.coalesce("root", "b").alias("root"))
    parts = stars.select("a", "b", F.explode("residue").alias("shingle"))
    held = parts.groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shares = storage.stored(parts.join(held, ["a", "shingle"]).join(known, ["a", "b"]), "residues")
    # A partner has so much in common with an open member that it holds one of any size - ``percent`` % + 1 shingles
    # of the residue. Taking the rarest first, those that nobody else holds come free.
    own = Window.partitionBy("a", "b")
    alone = F.col("size") - F.col("common") - F.count(F.lit(1)).over(own)
    needed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - alone
    keys = (shares.where("not linked").withColumn("needed", needed)
            .withColumn("place", F.row_number().over(own.orderBy("holders", "shingle"))).where("place <= needed")
            .select("a", F.col("b").alias("x"), F.col("root").alias("root_x"), "shingle"))
    shared = keys.join(shares.select("a", "b", "root", "shingle"), ["a", "shingle"]).where("root <> root_x")
    loose = known.where("not linked").select("a", F.col("b").alias("x"), F.col("common").alias("common_x"),
                                             F.col("size").alias("size_x"), F.col("root").alias("root_x"))
    inner = f"common * 100 >= size * {percent}"
    plain = (loose.where(inner.replace("common", "common_x").replace("size", "size_x"))
             .join(known.where(inner), "a")
             .where(f"root <> root_x and least(common, common_x) * {100 + percent} >= (size + size_x) * {percent}"))
    found = shared.select("x", "b").unionByName(plain.select("x", "b"))
    return found.select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, identifier: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of non-white-space with A-Z lowered; a text of fewer than five words is one
    shingle. Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (it is that smallest one). Null and empty texts have no shingle
    and no link. Rows that repeat an id are one document in the graph. Rows without an id are
    returned unlinked, with a null component, and stay.
    """
    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketches = storage.stored(plain.mapInArrow(_sketched(_bands(percent)), _SKETCH), "sketches")
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    key = ["n_shingles", "set_a", "set_b"]
    same = storage.stored(copies.elect(sketches.where(usable).select("doc_id", *key), key, "doc_id")
                          .withColumnRenamed("keep_id", "node"), "sets")

    # one row per distinct set: all rows but the copies that another id stands for
    hidden = same.where("doc_id <> node").select("doc_id", *key)
    entries = (sketches.where(usable).join(hidden, ["doc_id", *key], "left_anti")
               .select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = storage.stored(entries.join(crowded, "bucket"), "buckets")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = (members.join(met, "node").groupBy("bucket")
            .agg(F.max(F.struct("met", (-F.col("node")).alias("less"))).alias("hub"))
            .select("bucket", (-F.col("hub.less")).alias("a")))

    near = members.select(F.col("node").alias("doc_id")).distinct()
    # the list of members grows with the table, so it is never broadcast
    sets = storage.stored(plain.join(near.hint("merge"), "doc_id", "left_semi")
                          .mapInArrow(_signed(_bands(percent)), "node long, signature binary, shingles binary"), "shingles")

    pairs = members.join(hubs, "bucket").select("a", F.col("node").alias("b")).where("a <> b").distinct()
    stars = storage.stored(_with_sets(pairs, sets).mapInArrow(_compared(percent), _STAR), "stars")
    links = stars.where("linked").select("a", "b")
    rest = _with_sets(_open_pairs(stars, components.connected(links), percent), sets)
    links = storage.stored(links.unionByName(rest.mapInArrow(_similar(percent), "a long, b long")), "links")

    # ids that share a set, and sets that share an id, are links as well
    label = same.where("group_size > 1 or doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    repeated = same.groupBy("doc_id").count().where("count > 1").limit(1).count()
    if repeated:
        found = components.connected(links.unionByName(label)).withColumnRenamed("node", "doc_id")
    else:
        roots = components.connected(links)
        found = (same.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
                 .where("root <> doc_id"))
    out = F.coalesce("root", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", out.alias("component_id"), out.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents, linked from a similarity of 85 percent on."""
    return near_copies(storage.read(spark, folder), percent=85)
