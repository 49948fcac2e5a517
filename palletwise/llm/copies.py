"""Exact deduplication: sorted runs of text digests, merged level by level in a tree.

Every row belongs to one of many leaf runs. A run holds each digest once, with the identifier
that stays and a count. Groups of ``FAN_IN`` runs are then merged until one run is left, so a text
that makes up a third of the table is counted by every leaf run for itself and reaches the last
merge as a few rows. The verdict travels back over (run, digest), which keeps such a text
spread over as many keys as there are leaf runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage

FAN_IN = 8
LEVELS = 3


def elect(rows: DataFrame, keys: list[str], identifier: str, keep: str = "smallest") -> DataFrame:
    """Add ``keep_id`` (the smallest or largest identifier of equal keys) and ``group_size``.

    ``rows`` is read twice, so it should be a stored table. Null keys equal each other. A null
    identifier stays only where the group has no other.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    leaves = FAN_IN ** LEVELS
    placed = rows.withColumn("_run", F.pmod(F.xxhash64(identifier), F.lit(leaves)).cast("int"))
    # a struct as the aggregate makes Spark sort each run by its keys and merge sorted runs
    held = pick(F.when(F.col(identifier).isNotNull(), F.struct(F.col(identifier).alias("id"))))
    leaf = placed.groupBy("_run", *keys).agg(held.alias("_kept"), F.count(F.lit(1)).alias("group_size"))
    merged = leaf
    for _ in range(LEVELS):
        merged = (merged.withColumn("_run", F.floor(F.col("_run") / FAN_IN).cast("int"))
                  .groupBy("_run", *keys)
                  .agg(pick("_kept").alias("_kept"), F.sum("group_size").alias("group_size")))
    groups = merged.where("group_size > 1").select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_kept.id").alias("keep_id"), "group_size")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    verdicts = (leaf.select(F.col("_run").alias("_leaf"), *keys).join(groups, _all(same))
                .drop(*keys))
    return (placed.join(verdicts, _all([F.col("_run") == F.col("_leaf"), *same]), "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col(identifier))
                        .otherwise(F.col("keep_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
            .drop("_run", "_leaf", *[f"_{k}" for k in keys]))


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def exact_copies(docs: DataFrame, identifier: str = "doc_id", text: str = "text",
                 keep: str = "largest") -> DataFrame:
    """Find rows with byte-identical texts; one identifier of each group stays.

    Texts count as equal when their SHA-256, their length and a second, independent hash agree.
    A null text is an empty one. Returns a row per input row: the identifier as ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows repeated with the same
    identifier all count and all carry the same verdict; other columns of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digests = docs.select(F.col(identifier).alias("doc_id"), F.unhex(F.sha2(body, 256)).alias("digest"),
                          F.octet_length(body).alias("size"), F.xxhash64(body).alias("check"))
    elected = elect(storage.stored(digests, "digests"), ["digest", "size", "check"], "doc_id", keep)
    return elected.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; the newest (largest) ``doc_id`` stays."""
    return exact_copies(storage.read(spark, folder))


def drop_copies(docs: DataFrame, identifier: str = "doc_id", text: str = "text",
                keep: str = "largest") -> DataFrame:
    """Keep one row of each distinct text, with all columns of ``docs``."""
    verdicts = exact_copies(docs, identifier, text, keep)
    gone = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    again = (verdicts.where("kept and group_size > 1").groupBy("doc_id", "text_sha256").count()
             .where("count > 1").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")))
    sha = F.sha2(F.coalesce(docs[text], F.lit("")), 256)
    match = docs[identifier].eqNullSafe(F.col("_id")) & (sha == F.col("_sha"))
    once = docs.join(gone.distinct().unionByName(again), match, "left_anti")
    repeated = docs.join(again, match, "left_semi")
    return once.unionByName(repeated.withColumn("_sha", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
                            .dropDuplicates([identifier, "_sha"]).drop("_sha"))
