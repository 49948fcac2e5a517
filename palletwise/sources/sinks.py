"""Writing results: staging tables, period partitions, snapshots, views and versioned facts.

Paths are always passed in. A table being rewritten is written to a new location, never over
the files its own plan reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.session import new_work_dir


def truncate_and_load(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Replace every row of the table at ``path`` with ``df``; returns the table read back.

    ``sort_by`` sorts rows within each partition before writing (no shuffle), so Parquet row
    groups are clustered by those columns and their min/max statistics prune key lookups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stages_in(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that stores the named stages of one run under ``folder`` and reads them back."""
    return lambda rows, name: truncate_and_load(rows, f"{folder}/{name}")


def replace_period(df: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one ``year``/``month`` partition of the table at ``path`` with ``df``; other months stay as they are.

    ``df`` is computed and written aside first. The month is then swapped in by moving finished files, so a run that
    fails leaves the old rows readable. An empty result clears the month.
    """
    rows = truncate_and_load(df.drop("year", "month"), new_work_dir(df.sparkSession, "period"))
    if rows.isEmpty():
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={year}/month={month}")
        return
    (rows.withColumn("year", F.lit(year)).withColumn("month", F.lit(month)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))


def store_period(df: DataFrame, path: str, year: int, month: int) -> DataFrame:
    """Replace the period in the table at ``path`` with ``df`` and return the stored rows, columns in ``df``'s order."""
    replace_period(df, path, year, month)
    return read_period(df.sparkSession, path, year, month).select(*df.columns)


def write_partitioned_by_period(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` partitioned by ``year`` and ``month``, a large month in several files; returns the stored table."""
    df.hint("rebalance", F.col("year"), F.col("month")).write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_period(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """The rows of one period of a period-partitioned table (partition pruning applies)."""
    df = spark.read.parquet(path)
    return df.filter((df["year"] == year) & (df["month"] == month))


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a snapshot table from a query."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_view(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Publish ``df`` as a named (temporary) view and return the view as a table scan."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df.sparkSession.table(name)


def create_typed_table(spark: SparkSession, name: str, path: str, columns: str) -> None:
    """Create a Parquet table with declared columns, e.g. ``"first_name STRING, last_name STRING"``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")


def add_column(spark: SparkSession, name: str, column: str, sql_type: str) -> None:
    """Add a nullable column; rows written before read it as NULL."""
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({column} {sql_type})")
