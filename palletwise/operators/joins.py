"""Join operators the costing and reporting jobs share.

They are written so that Catalyst plans hash-partitioned equi-joins: an OR condition becomes an
explode of the two ends, an interval containment gets a day key, and null-aware exclusion is an
anti join plus a one-row guard instead of a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def either_end_pairs(tasks: DataFrame, locations: DataFrame, plant: str = "plant_id",
                     ends: tuple[str, str] = ("to_location", "from_location"),
                     location: str = "location") -> DataFrame:
    """Pair each task with every location row of its plant equal to either of its ends.

    A location row equal to both ends pairs once; two different matching rows (or a row listed
    twice) give two pairs. Adds ``matched_end`` ('both', 'to' or 'from'). Instead of joining on
    ``plant`` with an OR residual (few keys, heavy skew), the distinct ends are exploded and
    joined on ``(plant, location)``.
    """
    to_end, from_end = ends
    probe = tasks.withColumn("_end", F.explode(F.array_distinct(F.array(F.col(to_end), F.col(from_end)))))
    probe = probe.filter(F.col("_end").isNotNull())
    loc = locations.withColumnRenamed(plant, "_loc_plant").withColumnRenamed(location, "_loc_key")
    pairs = probe.join(loc, (F.col(plant) == F.col("_loc_plant")) & (F.col("_end") == F.col("_loc_key")), "inner")
    matched = (F.when((F.col(to_end) == F.col("_end")) & (F.col(from_end) == F.col("_end")), F.lit("both"))
               .when(F.col(to_end) == F.col("_end"), F.lit("to"))
               .otherwise(F.lit("from")))
    return (pairs.withColumn("matched_end", matched)
            .withColumn(location, F.col("_loc_key"))
            .drop("_end", "_loc_plant", "_loc_key"))


def without_either_end(tasks: DataFrame, locations: DataFrame, plant: str = "plant_id",
                       ends: tuple[str, str] = ("to_location", "from_location"),
                       location: str = "location") -> DataFrame:
    """Tasks whose two ends both miss the location rows of their plant (NULL ends match nothing)."""
    keys = locations.select(F.col(plant).alias("_lp"), F.col(location).alias("_lk")).distinct()
    out = tasks
    for end in ends:
        out = out.join(keys, (F.col(plant) == F.col("_lp")) & (F.col(end) == F.col("_lk")), "left_anti")
    return out


def contained_pairs(inner: DataFrame, outer: DataFrame, keys: Sequence[str],
                    start: str = "lock_datetime", end: str = "quantity_datetime",
                    inner_prefix: str = "b_", outer_prefix: str = "c_") -> DataFrame:
    """Pairs of an inner and an outer interval with equal keys where the inner lies inside the outer.

    Containment is end-inclusive: both ends of the inner interval lie between those of the outer. Every
    non-key column is prefixed (``b_`` for the inner side, ``c_`` for the outer) so both survive.

    Besides the keys, the join uses the calendar day of the inner start: the outer interval is
    exploded over the days it spans, which keeps the per-key pairing linear in the number of days
    rather than quadratic in a user's month. The result is exactly the plain containment join, also
    where an interval ends a few seconds before it starts.
    """
    keys = list(keys)

    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(prefix + c) for c in df.columns if c not in keys])

    i = prefixed(inner, inner_prefix).withColumn("_day", F.to_date(F.col(inner_prefix + start)))
    o = prefixed(outer, outer_prefix).withColumn(
        "_day", F.explode(F.sequence(F.to_date(F.col(outer_prefix + start)), F.to_date(F.col(outer_prefix + end)))))
    within = [F.col(inner_prefix + c).between(F.col(outer_prefix + start), F.col(outer_prefix + end)) for c in (start, end)]
    cond = within[0] & within[1]
    return i.join(o, keys + ["_day"], "inner").filter(cond).drop("_day")


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT other_col FROM other)``, null-aware, without a nested-loop join.

    Rows survive when ``other`` is empty, or when ``col`` is not NULL, absent from ``other`` and
    ``other`` holds no NULL. The membership test is a hash anti join; the NULL rule needs only a
    one-row summary of ``other``, which is what gets broadcast.
    """
    values = other.select(F.col(other_col).alias("_v"))
    summary = values.agg(F.count(F.lit(1)).alias("_n"),
                         F.max(F.col("_v").isNull().cast("int")).alias("_has_null"))
    kept = df.join(values.filter(F.col("_v").isNotNull()).distinct(), F.col(col) == F.col("_v"), "left_anti")
    kept = kept.crossJoin(F.broadcast(summary))
    keep = (F.col("_n") == 0) | (F.col(col).isNotNull() & (F.col("_has_null") == 0))
    return kept.filter(keep).drop("_n", "_has_null")


def not_in_rows(df: DataFrame, cols: Sequence[str], other: DataFrame, other_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose tuple ``cols`` is not a row of ``other``.

    A hash anti join; exact SQL tuple NOT IN semantics as long as neither side has NULLs in the
    compared columns, which holds wherever the jobs use it.
    """
    other_cols = list(other_cols or cols)
    right = other.select(*[F.col(o).alias(f"_r{i}") for i, o in enumerate(other_cols)]).distinct()
    cond: Column | None = None
    for i, c in enumerate(cols):
        term = F.col(c) == F.col(f"_r{i}")
        cond = term if cond is None else cond & term
    return df.join(right, cond, "left_anti")
