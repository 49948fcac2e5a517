"""Hourly extract loads into the order-history and location-history facts.

:func:`load_files` is the load itself: it stages the named extract files, merges them into a
:class:`FactStore` and logs them. Called every hour it gets one new file; after a stop it catches up with
all that are missing. Files may arrive in any order, and none is applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from palletwise import config
from palletwise.operators.aggregates import key_counts, keep_unique_keys
from palletwise.operators.merge import (AMBIGUOUS, HISTORY, changes_by_key, keys_present, latest_per_key, merge_changes,
                                        merge_insert_only, merge_upsert)
from palletwise.session import new_work_dir
from palletwise.sources import tables as tb
from palletwise.sources.extracts import (LOCATION_FACT_COLUMNS, LOCATION_FIELDS, LOCATION_KEY, ORDER_FACT_COLUMNS,
                                         ORDER_FIELDS, ORDER_FILE_KEY, ORDER_KEY, location_rows_to_fact, order_rows_to_fact,
                                         packed_date_decode_failures, read_extract, stage_location_extract,
                                         stage_order_extract, staged_files)
from palletwise.sources.sinks import truncate_and_load
from palletwise.sources.store import FactStore


# Order history ----------------------------------------------------------------------------

def clean_order_rows(rows: DataFrame) -> DataFrame:
    """Drop records with a NULL key field and every record whose key repeats within its file."""
    return keep_unique_keys(rows, ["dl_file_name", *ORDER_FILE_KEY])


def rejected_order_extract_rows(extract: DataFrame) -> DataFrame:
    """Records the order load refuses, with the reason and the key's count in its file."""
    file_key = ["dl_file_name", *ORDER_FILE_KEY]
    repeated = key_counts(extract, file_key, "occurrences").filter(F.col("occurrences") > 1)
    repeated_rows = extract.join(repeated, file_key, "inner").withColumn("reason", F.lit("repeated_key"))
    null_rows = (extract.filter(~keys_present(ORDER_FILE_KEY)).withColumn("occurrences", F.lit(1).cast("long"))
                 .withColumn("reason", F.lit("null_key")))
    return repeated_rows.unionByName(null_rows).select(
        "dl_file_name", "sourcedbms", "hspnt", "hscus", "hstic", "hslot", "hsltx", "hssdt", "rrn", "hsqty", "reason",
        F.col("occurrences").cast("long").alias("occurrences"))


def order_line_versions(extract: DataFrame) -> DataFrame:
    """Every state of an order line: a row per stretch of files with the same quantity, difference flag and status."""
    rows = clean_order_rows(extract)
    of_line = Window.partitionBy(*ORDER_FILE_KEY).orderBy("dl_file_name")
    state = F.struct("hsqty", "hsdif", "hssts")
    starts = rows.withColumn("_before", F.lag(state).over(of_line)).filter(~state.eqNullSafe(F.col("_before")))
    names = dict(zip(ORDER_FILE_KEY[1:], ["plant_id", "customer_id", "ticket_id", "lot_id", "lot_extended_id", "ship_date_numeric", "rrn"]))
    return starts.select("sourcedbms", *[F.col(field).alias(name) for field, name in names.items()], F.row_number().over(of_line).alias("version"),
                         F.col("hsqty").alias("quantity"), F.col("hsdif").alias("difference_flag"), F.col("hssts").alias("status_flag"),
                         F.col("dl_file_name").alias("valid_from_file"), F.lead("dl_file_name").over(of_line).alias("valid_to_file"))


def order_history_load_counts(extract: DataFrame) -> DataFrame:
    """Per file: rows staged, rejected, updated (key seen in an earlier file) and inserted."""
    staged = extract.groupBy("dl_file_name").agg(F.count(F.lit(1)).alias("staged"))
    rows = order_rows_to_fact(clean_order_rows(extract), keep_file=True)
    first = rows.filter(keys_present(ORDER_KEY)).groupBy(*ORDER_KEY).agg(F.min("dl_file_name").alias("_first"))
    rows = rows.join(first, ORDER_KEY, "left")
    rows = rows.withColumn("_upd", F.coalesce(F.col("_first") < F.col("dl_file_name"), F.lit(False)))
    applied = rows.groupBy("dl_file_name").agg(F.count(F.lit(1)).alias("_kept"),
                                               F.sum(F.col("_upd").cast("long")).alias("updated"))
    out = staged.join(applied, "dl_file_name", "left")
    kept = F.coalesce("_kept", F.lit(0))
    upd = F.coalesce("updated", F.lit(0)).cast("long")
    # One row per file: the numbering window runs over that small per-file summary only.
    seq = F.row_number().over(Window.orderBy("dl_file_name")).cast("int")
    return out.select(seq.alias("seq"), "dl_file_name", "staged", (F.col("staged") - kept).alias("rejected"),
                      upd.alias("updated"), (kept - upd).alias("inserted"))


# Location history -------------------------------------------------------------------------

def apply_location_file(fact: DataFrame, extract: DataFrame, file: str, now: dt.datetime,
                        actor: str = config.LOAD_ACTOR) -> DataFrame:
    """One hourly call: the fact after upserting every record of ``file`` (no deduplication)."""
    rows = location_rows_to_fact(extract.filter(F.col("dl_file_name") == file))
    return merge_upsert(fact.select(*LOCATION_FACT_COLUMNS), rows, LOCATION_KEY, now, actor)


def apply_newer_location_changes(fact: DataFrame, extract: DataFrame, now: dt.datetime,
                                 actor: str = config.LOAD_ACTOR) -> DataFrame:
    """Upsert the newest change per key from all files; a fact row changes only for a strictly later time."""
    rows = location_rows_to_fact(extract, keep_file=True)
    newest = latest_per_key(rows.filter(keys_present(LOCATION_KEY)), LOCATION_KEY,
                            ["last_maintenance_datetime", "dl_file_name", "dl_ins_dt"])
    source = newest.unionByName(rows.filter(~keys_present(LOCATION_KEY))).select(*LOCATION_FACT_COLUMNS)

    return merge_upsert(fact.select(*LOCATION_FACT_COLUMNS), source, LOCATION_KEY, now, actor,
                        condition="sent.last_maintenance_datetime > held.last_maintenance_datetime")


def insert_new_locations(fact: DataFrame, extract: DataFrame) -> DataFrame:
    """Extract records an insert-only merge would append: key absent from the fact."""
    keyed = extract.select("*", *[F.col(e).alias(k) for e, k in zip(
        ["hlpnt", "hlcus", "hllot", "hlltx", "hlloc", "hllic"],
        ["plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "license_id"])])
    new = merge_insert_only(fact, keyed, LOCATION_KEY)
    return new.select("dl_file_name", "sourcedbms", "hlpnt", "hlcus", "hllot", "hlltx", "hlloc", "hllic", "rrn",
                      "hlqty", "hlmdte", "hltime")


PALLET_KEY = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "license_id"]


def current_pallet_location(history: DataFrame) -> DataFrame:
    """The latest location row of every pallet licence (NULL key parts group together)."""
    cols = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "license_id", "location_id", "location_quantity",
            "qualifier", "status_flag", "last_matinenance_date", "last_maintenance_time", "last_maintenance_datetime",
            "rrn"]
    return latest_per_key(history.select(*cols), PALLET_KEY, ["last_matinenance_date", "last_maintenance_time", "rrn"])


# Stored facts -----------------------------------------------------------------------------

class HourlyLoad(NamedTuple):
    """What tells one hourly load from the other."""

    fields: dict[str, str]
    clean: Callable[[DataFrame], DataFrame]
    to_fact: Callable[[DataFrame, bool], DataFrame]
    columns: list[str]
    key: list[str]


ORDERS = HourlyLoad(ORDER_FIELDS, clean_order_rows, order_rows_to_fact, ORDER_FACT_COLUMNS, ORDER_KEY)
LOCATIONS = HourlyLoad(LOCATION_FIELDS, lambda rows: rows, location_rows_to_fact, LOCATION_FACT_COLUMNS, LOCATION_KEY)


def open_store(spark: SparkSession, load: HourlyLoad, root: str, start: DataFrame | None = None, parts: int = 32) -> FactStore:
    """The stored fact under ``root``; a new one takes the rows of ``start``, or none."""
    nothing = spark.createDataFrame([], ", ".join(f"{field} {kind}" for field, kind in (
        load.fields | {"sourcedbms": "string", "rrn": "bigint", "dl_ins_dt": "timestamp_ntz", "dl_ins_usr": "string"}).items()))
    shape = load.to_fact(nothing, False).select(*load.columns, *[F.lit(None).cast(t).alias(c) for c, t in HISTORY.items()])
    store = FactStore(spark, root, StructType([field for field in shape.schema]), load.key, parts)
    if start is not None and not store.exists():
        store.replace(start.select(*load.columns, *[F.lit(None).cast(t).alias(c) for c, t in HISTORY.items()]))
    return store


def load_files(load: HourlyLoad, store: FactStore, extract: DataFrame, now: dt.datetime, files: Sequence[str] | None = None,
               actor: str = config.LOAD_ACTOR) -> DataFrame:
    """Apply the named files (or all of ``extract``) that the stored fact has not seen yet, and return the fact.

    The outcome is that of applying every file in name order, whatever order they arrive in. A
    file with two rows for one fact row stops the load with an error that names it; the files before it are
    applied, and the next call goes on there.
    """
    if files is None:
        files = [r[0] for r in extract.select("dl_file_name").distinct().collect()]  # one short name per hour
    pending = sorted(set(files) - set(store.applied()))
    if pending:
        store.settle()
        _apply(load, store, extract, now, pending, actor)
    return store.read().select(*load.columns)


def add_file(load: HourlyLoad, store: FactStore, extract: DataFrame, now: dt.datetime, actor: str = config.LOAD_ACTOR) -> None:
    """Apply a file that has just landed, with the outcome of :func:`load_files` but at the cost of its own rows.

    Only a late file, which others with later names came before, is merged into the fact at once.
    """
    files = [r[0] for r in extract.select("dl_file_name").distinct().collect()]
    applied = store.applied()
    new = sorted(set(files) - set(applied))
    if len(new) > 1 or (new and applied and new[0] < max(applied)):
        load_files(load, store, extract, now, new, actor)
    elif new:
        staged = truncate_and_load(staged_files(extract, load.fields, new), f"{store.root}/staging")
        store.add(load.to_fact(load.clean(staged), True), new[0], now, actor)


def _apply(load: HourlyLoad, store: FactStore, extract: DataFrame, now: dt.datetime, files: list[str], actor: str) -> None:
    staged = truncate_and_load(staged_files(extract, load.fields, files), f"{store.root}/staging")
    rows = load.to_fact(load.clean(staged), True)
    parts = store.touched(rows)
    changes = changes_by_key(rows, load.key, "dl_file_name")
    try:
        store.replace(merge_changes(store.read(parts), changes, load.key, now, actor), parts, files)
    except PySparkException as error:
        if AMBIGUOUS not in str(error):
            raise
        if len(files) == 1:
            raise ValueError(f"{AMBIGUOUS}: {files[0]}") from error
        half = len(files) // 2  # find the file by halves, keeping all before it
        _apply(load, store, extract, now, files[:half], actor)
        _apply(load, store, extract, now, files[half:], actor)


# Table-level entry points -----------------------------------------------------------------

def stage_order_extract_from_tables(spark: SparkSession, base: str, file: str = config.DEFAULT_ORDER_FILE,
                                    now_pacific: dt.datetime = config.DEFAULT_NOW_PACIFIC,
                                    target: str | None = None) -> DataFrame:
    """Stage one order-history file, replacing the rows of the staging table at ``target`` (a new one by default)."""
    staged = stage_order_extract(read_extract(spark, base, tb.ORDER_EXTRACT, ORDER_FIELDS), file, now_pacific)
    return truncate_and_load(staged, target or new_work_dir(spark, "order-staging"))


def stage_location_extract_from_tables(spark: SparkSession, base: str, file: str = config.DEFAULT_LOCATION_FILE,
                                       now_pacific: dt.datetime = config.DEFAULT_NOW_PACIFIC,
                                       target: str | None = None) -> DataFrame:
    """Stage one location-history file, replacing the rows of the staging table at ``target`` (a new one by default)."""
    staged = stage_location_extract(read_extract(spark, base, tb.LOCATION_EXTRACT, LOCATION_FIELDS), file, now_pacific)
    return truncate_and_load(staged, target or new_work_dir(spark, "location-staging"))


def rejected_order_extract_rows_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return rejected_order_extract_rows(tb.read_table(spark, base, tb.ORDER_EXTRACT))


def packed_date_decode_failures_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return packed_date_decode_failures(tb.read_table(spark, base, tb.ORDER_EXTRACT),
                                       tb.read_table(spark, base, tb.LOCATION_EXTRACT))


def load_order_history(spark: SparkSession, base: str, now: dt.datetime = config.DEFAULT_NOW, file: str | None = None,
                       root: str | None = None) -> DataFrame:
    """The hourly order-history call: apply ``file`` to the fact stored under ``root`` and return the fact.

    Without ``file``, all files not applied yet are; without ``root``, a new empty fact is started.
    """
    store = open_store(spark, ORDERS, root or new_work_dir(spark, "order-history"))
    return load_files(ORDERS, store, read_extract(spark, base, tb.ORDER_EXTRACT, ORDER_FIELDS), now, file and [file])


def order_line_versions_from_tables(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The versions of all order lines, which replace the table at ``target`` (a new one by default)."""
    versions = order_line_versions(read_extract(spark, base, tb.ORDER_EXTRACT, ORDER_FIELDS))
    return truncate_and_load(versions, target or new_work_dir(spark, "order-versions"))


def order_history_load_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_history_load_counts(tb.read_table(spark, base, tb.ORDER_EXTRACT))


def load_location_history(spark: SparkSession, base: str, now: dt.datetime = config.DEFAULT_NOW, file: str | None = None,
                          root: str | None = None) -> DataFrame:
    """The hourly location-history call, like :func:`load_order_history`; a new store starts from the loaded fact."""
    store = open_store(spark, LOCATIONS, root or new_work_dir(spark, "location-history"),
                       start=tb.read_table(spark, base, tb.LOCATION_HISTORY))
    return load_files(LOCATIONS, store, read_extract(spark, base, tb.LOCATION_EXTRACT, LOCATION_FIELDS), now, file and [file])


# Columns shown by the location calls' summaries of the new fact.
LOCATION_SUMMARY = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "location_quantity",
                    "license_id", "rrn", "qualifier", "status_flag", "last_maintenance_datetime", "sourcedbms",
                    "cdw_ins_dt", "cdw_upd_dt"]


def load_location_file(spark: SparkSession, base: str, file: str = config.DEFAULT_LOCATION_FILE,
                       now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """One hourly location call against the loaded fact; writes the new fact and returns its summary columns."""
    fact = apply_location_file(tb.read_table(spark, base, tb.LOCATION_HISTORY),
                               tb.read_table(spark, base, tb.LOCATION_EXTRACT), file, now)
    return truncate_and_load(fact, f"{new_work_dir(spark, 'location-file')}/fact").select(*LOCATION_SUMMARY)


def apply_newer_location_changes_from_tables(spark: SparkSession, base: str,
                                             now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    fact = apply_newer_location_changes(tb.read_table(spark, base, tb.LOCATION_HISTORY),
                                        tb.read_table(spark, base, tb.LOCATION_EXTRACT), now)
    return truncate_and_load(fact, f"{new_work_dir(spark, 'location-newer')}/fact").select(*LOCATION_SUMMARY)


def insert_new_locations_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return insert_new_locations(tb.read_table(spark, base, tb.LOCATION_HISTORY),
                                tb.read_table(spark, base, tb.LOCATION_EXTRACT))


def current_pallet_location_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return current_pallet_location(tb.read_table(spark, base, tb.LOCATION_HISTORY))
