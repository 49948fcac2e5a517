"""Grouping and window operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "_key_rows") -> DataFrame:
    """Rows per non-NULL key, counted with partial aggregation before the shuffle."""
    keys = list(keys)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once; every copy of a repeated key and every NULL key goes.

    Keys are counted by an aggregate (pre-aggregated map-side) and the rows kept by a semi join
    with the keys seen once, so a key repeated millions of times never has its rows buffered
    together the way a count window would.
    """
    keys = list(keys)
    once = key_counts(df, keys).filter(F.col("_key_rows") == 1).drop("_key_rows")
    return df.join(once, keys, "left_semi")


def groups_with_count(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Keys of groups holding exactly ``n`` rows (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") == n).drop("_rows")


def pro_rata(part: Column, total: Column, amount: Column) -> Column:
    """``part / total * amount`` when the total is positive, else 0 (NULL amount stays NULL)."""
    return F.when(total > 0, part / total * amount).otherwise(F.lit(0.0))


def shares_of_classes(df: DataFrame, group_keys: Sequence[str], class_col: str,
                      classes: dict[str, Column]) -> DataFrame:
    """Per group of ``group_keys`` + ``class_col``: its row count as a percentage of its class.

    ``classes`` maps an output column to the test that puts a ``class_col`` value in that class
    (e.g. pallet type 'WHITE'); a group outside the class, or with a NULL value, gets 0. The class
    sizes form a one-row aggregate, joined by broadcast.
    """
    counts = df.groupBy(*group_keys, class_col).agg(F.count(class_col).alias("_n"))
    totals = df.agg(*[F.count(F.when(test, F.col(class_col))).alias(f"_t_{name}") for name, test in classes.items()])
    out = counts.crossJoin(F.broadcast(totals))
    for name, test in classes.items():
        out = out.withColumn(name, F.when(test, F.col("_n") / F.col(f"_t_{name}") * 100).otherwise(F.lit(0.0)))
    return out.drop("_n", *[f"_t_{name}" for name in classes])
