"""Table mutations expressed as joins: each returns the new table as a DataFrame.

Parquet has no MERGE, UPDATE or DELETE, so an upsert is a join of the old table with the
changes. Keys compare with ``=``: a NULL key never matches. Audit stamps follow one rule: an
insert sets ``cdw_ins_dt``/``cdw_ins_usr`` and leaves the update pair NULL; an update sets the
update pair and keeps the insert pair.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMBIGUOUS = "ambiguous merge"

#: What a fact row remembers of the extract files that made it.
HISTORY = {"first_file": "string", "first_file_rows": "bigint", "last_file": "string"}


def keys_present(keys: Sequence[str], prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b, [F.col(prefix + k).isNotNull() for k in keys])


def fail_if(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Stops the job with ``message`` when any row meets ``condition``; otherwise passes rows through.

    Expressed as a filter so that column pruning cannot drop the check.
    """
    return df.filter(F.when(condition, F.raise_error(F.lit(message))).isNull())


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both tables side by side: ``held`` is the target's row and ``sent`` the source's, NULL where a side has none."""
    held = target.selectExpr(f"struct({', '.join(target.columns)}) AS held")
    sent = source.selectExpr(f"struct({', '.join(source.columns)}) AS sent")
    return held.join(sent, F.expr(" AND ".join(f"held.{k} = sent.{k}" for k in keys)), "full_outer")


def _merged(joined: DataFrame, columns: Sequence[str], taken: str, special: dict[str, str]) -> DataFrame:
    """The new rows: source values where ``taken``, target values elsewhere, ``special`` expressions for some columns."""
    value = lambda c: special.get(c, f"IF({taken}, sent.{c}, held.{c})")
    return joined.selectExpr(*[f"{value(c)} AS {c}" for c in columns])


def _timestamp(now: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ'{now}'"


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], now: dt.datetime, actor: str,
                 condition: str = "true") -> DataFrame:
    """Upsert ``source`` into ``target`` (both in the target's columns).

    Matched target rows take the source values and the update stamp, keeping their insert
    stamp; with a ``condition`` on the rows ``held`` and ``sent`` only where it is true (NULL keeps
    the old row). Unmatched source rows are inserted, repeats included. Two source rows
    matching one target row stop the job, as an ambiguous MERGE would. Each table is read once.
    """
    counted = source.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))  # partitioned as the join is
    joined = fail_if(_joined(target, counted, keys), F.expr("held IS NOT NULL AND sent._rows > 1"),
                     f"{AMBIGUOUS}: several source rows match one target row")
    update = f"(held IS NOT NULL AND sent IS NOT NULL AND coalesce({condition}, false))"
    return _merged(joined, target.columns, f"held IS NULL OR {update}", {
        "cdw_ins_dt": f"IF(held IS NULL, {_timestamp(now)}, held.cdw_ins_dt)",
        "cdw_ins_usr": f"IF(held IS NULL, '{actor}', held.cdw_ins_usr)",
        "cdw_upd_dt": f"IF({update}, {_timestamp(now)}, held.cdw_upd_dt)",
        "cdw_upd_usr": f"IF({update}, '{actor}', held.cdw_upd_usr)"})


def changes_by_key(rows: DataFrame, keys: Sequence[str], file: str) -> DataFrame:
    """What a set of extract files, applied in name order, makes of each key, as rows to be merged.

    A key that several files carry ends with the values of the last one, in as many rows as the first
    one inserts. ``first_file``, ``first_file_rows`` and ``last_file`` keep that history. Rows with a NULL in the
    key stay as they are. A file after the key's first one that holds the key twice stops the job.

    All windows share the partitioning of the keys, which the merge needs anyway.
    """
    values = [c for c in rows.columns if c not in (*keys, file)]
    of_key, keyed = f"OVER (PARTITION BY {', '.join(keys)})", " AND ".join(f"{k} IS NOT NULL" for k in keys)
    seen = rows.selectExpr("*", f"count(*) OVER (PARTITION BY {', '.join(keys)}, {file}) AS first_file_rows",
                           f"IF({keyed}, min({file}) {of_key}, {file}) AS first_file",
                           f"max(struct({file}, {', '.join(values)})) {of_key} AS _last")
    seen = fail_if(seen, F.expr(f"{file} > first_file AND first_file_rows > 1"), AMBIGUOUS).filter(f"{file} = first_file")
    later = f"({keyed} AND _last.{file} > {file})"
    return seen.selectExpr(*keys, *[f"IF({later}, _last.{c}, {c}) AS {c}" for c in values], "first_file", "first_file_rows",
                           f"IF({later}, _last.{file}, {file}) AS last_file")


def merge_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], now: dt.datetime, actor: str) -> DataFrame:
    """Upsert the result of :func:`changes_by_key`, so that files may arrive in any order.

    ``target`` has the same three history columns, NULL in rows that no file inserted. The outcome is always that
    of applying all files in name order: a late file does not overwrite values of a later one, and if
    it is the first to know a key, it decides how many rows the key has.
    """
    both = "held IS NOT NULL AND sent IS NOT NULL"
    older = "(held.first_file IS NULL OR held.first_file < sent.first_file)"  # the target knew the key first
    later = "(held.last_file IS NULL OR held.last_file < sent.last_file)"  # the files bring newer values
    joined = fail_if(_joined(target, changes, keys), F.expr(
        f"{both} AND IF({older}, sent.first_file_rows, held.first_file_rows) > 1"), AMBIGUOUS)
    changed = f"(({both}) OR (held IS NULL AND sent.first_file < sent.last_file))"
    updated = lambda c, stamp: f"IF({changed} AND ({later} OR held.{c} IS NULL), {stamp}, held.{c})"
    first = lambda c: f"IF(sent IS NULL OR (held IS NOT NULL AND {older}), held.{c}, sent.{c})"
    return _merged(joined, target.columns, f"sent IS NOT NULL AND {later}", {
        "cdw_ins_dt": f"IF(held IS NULL, {_timestamp(now)}, held.cdw_ins_dt)",
        "cdw_ins_usr": f"IF(held IS NULL, '{actor}', held.cdw_ins_usr)",
        "cdw_upd_dt": updated("cdw_upd_dt", _timestamp(now)), "cdw_upd_usr": updated("cdw_upd_usr", f"'{actor}'"),
        "first_file": first("first_file"), "first_file_rows": first("first_file_rows"),
        "last_file": "greatest(held.last_file, sent.last_file)"})


def merge_update_only(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows matched by key; unmatched target rows stay, nothing is inserted.

    ``source`` must hold one row per key (a second match would make the update ambiguous).
    """
    keys = list(keys)
    src = source.select(*keys, *[F.col(c).alias("_u_" + c) for c in columns]).withColumn("_u_hit", F.lit(True))
    out = target.join(src, keys, "left")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    return out.select(*[F.when(hit, F.col("_u_" + c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                        for c in target.columns])


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target (NULL keys never match, so they are new)."""
    return source.join(target.select(*keys).filter(keys_present(keys)).distinct(), list(keys), "left_anti")


def delete_using(target: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows without an equal-keyed row in ``other``."""
    return target.join(other.select(*keys).filter(keys_present(keys)).distinct(), list(keys), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending, NULLs last), remaining columns breaking ties.

    A max over a struct is an ordinary aggregate, so it is pre-aggregated before the shuffle and
    a key holding a large share of the rows never lands whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in others])
    top = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in others]).select(*df.columns)
