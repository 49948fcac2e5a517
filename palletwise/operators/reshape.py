"""Set operations and reshaping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletwise import config


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: all rows of all inputs, duplicates removed."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def unpivot_months(df: DataFrame, ids: Sequence[str], prefix: str, value: str,
                   month_col: str = "month", number_col: str | None = None) -> DataFrame:
    """Twelve ``<prefix><mon>`` columns to one row per non-NULL cell.

    ``month_col`` holds the upper-case abbreviation (JAN ... DEC); ``number_col``, if given,
    the month number. NULL cells give no row, zeros and negatives do.
    """
    cols = [f"{prefix}{m}" for m in config.MONTHS]
    long = df.unpivot(list(ids), cols, "_cell", value).filter(F.col(value).isNotNull())
    abbrev = F.upper(F.substring_index(F.col("_cell"), "_", -1))
    long = long.withColumn(month_col, abbrev)
    if number_col:
        numbers = F.create_map(*[x for i, m in enumerate(config.MONTHS) for x in (F.lit(m.upper()), F.lit(i + 1))])
        long = long.withColumn(number_col, numbers[F.col(month_col)])
    return long.drop("_cell")
