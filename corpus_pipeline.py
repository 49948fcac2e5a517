"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents its predecessor kept and returns them as
a table of the same columns, without those it rejects; the last returns the packed pieces.
``run`` writes each step's result to shared storage before the next one reads it.

Every step takes empty tables, null and empty texts and null identifiers. Rows repeated as a whole get the same verdict in each step;
the second step leaves one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import copies, near_copies, packing, personal_data, storage, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier, trained on the ``labels`` table, finds toxic. Null and empty texts stay."""
    model = toxicity.train(docs, storage.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text, the one with the smallest ``doc_id``. Null and empty texts are one text."""
    return copies.drop_copies(docs, keep="smallest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``. Texts without words stay."""
    gone = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; no document is removed, and null texts stay null. ``n_chars`` follows, where there is one."""
    model = personal_data.train(docs)
    clean = docs.withColumn("text", personal_data.masked(F.col("text"), model))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of at most 4096 tokens. An empty text is just its end mark."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = storage.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
