"""Quality rules: simple counts, and how much a text resembles trusted documents.

Words and pairs of neighbouring words are hashed into ``BUCKETS``. The relative frequencies of the buckets in
trusted documents and in the whole corpus give each bucket a log-likelihood ratio. A text's score is the
mean over its words and pairs. Texts that score below nearly all trusted ones are dropped. Everything is
built from native column functions, so no row leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage

BUCKETS = 1 << 13
#: Share of the trusted documents that the threshold may reject.
REJECTED = 0.005
WINDOW = 8
_SPACE = " \t\n\x0b\f\r"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use ``value`` several times in ``body`` but compute it once."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def _sum(numbers: Column, kind: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda total, x: total + x)


def repeated_words(found: Column) -> Column:
    """Number of words that lie in a window of eight words that occurs at least twice."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        again = lambda o: F.filter(o, lambda x, k: F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
                                   | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False)))
        places = _bound(ordered, lambda o: F.array_sort(F.transform(again(o), lambda x: x["at"])))
        own = lambda p: F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        count = _bound(places, lambda p: _sum(own(p), "int"))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)

    starts = lambda w: F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
    windows = lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    return _bound(found, lambda w: F.when(F.size(w) > WINDOW, _bound(windows(w), covered)).otherwise(0)).cast("long")


def quantile(values: DataFrame, share: float) -> float | None:
    """The exact quantile of the only column, interpolated between neighbours; None without rows.

    A sort over all partitions gives the ranks, so no task holds all values.
    """
    name = values.columns[0]
    ranked = storage.stored(values.sort(name).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)  # the upper bits number the sorted partitions, the others the rows in each
    sizes = sorted(ranked.groupBy(part.alias("part")).count().collect())
    rank = share * (sum(r["count"] for r in sizes) - 1)
    places, before = {}, 0
    for r in sizes:
        places |= {k: (r.part << 33) + k - before for k in {math.floor(rank), math.ceil(rank)} if before <= k < before + r["count"]}
        before += r["count"]
    found = {r.place: r[name] for r in ranked.where(F.col("place").isin(*places.values())).collect()} if places else {}
    if not found:
        return None
    low, high = found[places[math.floor(rank)]], found[places[math.ceil(rank)]]
    return low if low == high else (math.ceil(rank) - rank) * low + (rank - math.floor(rank)) * high


def _features(found: Column) -> Column:
    """The buckets of all words and of all pairs of neighbours."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return _bound(found, lambda w: F.flatten(F.transform(w, lambda x, k: F.array(bucket(x), bucket(x, F.get(w, k + 1))))))


def measured(docs: DataFrame, trusted: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Count and score every text. ``trusted`` holds identifiers of documents of the wanted kind.

    Returns a row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``. Null and empty texts have no words and fail. Without trusted
    documents all scores are 0, and only the fixed rules decide.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), body.alias("text"))
    wanted = storage.stored(trusted.select(F.col(identifier).cast("long").alias("doc_id")).distinct().withColumn("trusted", F.lit(True)), "trusted")
    # trusted documents may be many, so their identifiers are never sent to every executor
    counts = (plain.join(wanted.hint("merge"), "doc_id", "left").select("trusted", F.explode(_features(word_list(F.col("text")))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("good")).collect())  # at most BUCKETS rows
    n, good = sum(r.n for r in counts), sum(r.good for r in counts)
    ratios = {r.bucket: (r.good + 0.5) / (good + 0.5 * BUCKETS) / ((r.n + 0.5) / (n + 0.5 * BUCKETS)) for r in counts if good}
    # a constant column: Spark computes it once
    listed = ",".join(repr(math.log(ratios.get(b, 1.0))) for b in range(BUCKETS))
    weights = F.split(F.lit(listed), ",").cast("array<double>")
    score = lambda w: _bound(_features(w), lambda f: F.aggregate(f, F.lit(0.0), lambda total, b: total + F.get(weights, b))
                             / F.greatest(F.size(f), F.lit(1)))
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    words = word_list(F.col("text"))
    told = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"), score(w).alias("score"))

    rows = storage.stored(
        plain.select("doc_id", F.length(F.translate("text", _SPACE, "")).cast("long").alias("word_chars"),
                     (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                     (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                     _bound(words, told).alias("told"))
        .select("doc_id", "told.n_words", "word_chars", "n_symbols", "n_dup_lines", "told.n_repeat_words", "told.score"), "measures")
    best = quantile(rows.join(wanted, "doc_id", "left_semi").select("score"), REJECTED) if good else None
    threshold = F.lit(best if best is not None else float("-inf"))
    failed = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    return rows.withColumn("base_failed", F.expr(failed)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents against those that the ``labels`` table calls good."""
    trusted = storage.read(spark, folder, "labels").where("quality = 1")
    return measured(storage.read(spark, folder), trusted)
