"""Reading the document table and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palletwise.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once under the shared checkpoint folder and read them back.

    This cuts the lineage: whatever executor is lost later, nothing before this table runs again.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
