"""Repairs of fact tables from full snapshots: quarantine rows the snapshot lacks, delete them, re-apply.

Order of a repair run: (1) fact rows of a maintenance-date window whose key is missing from the
uncleaned snapshot become quarantine candidates; (2) candidates whose key is not quarantined yet
are appended, dated today; (3) fact rows matching a quarantine row dated today on key and
maintenance date are deleted; (4) the cleaned snapshot is upserted. The quarantine table is
written before the fact, so a stop between the two never loses rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.timecalc import date_literal
from palletwise.operators.aggregates import keep_unique_keys
from palletwise.operators.merge import delete_using, latest_per_key, merge_insert_only, merge_upsert
from palletwise.session import new_work_dir
from palletwise.sources import tables as tb
from palletwise.sources.extracts import CURRENT_LOCATION_MAP, INVENTORY_MAP, LOCATION_KEY, snapshot_rows_to_fact
from palletwise.sources.sinks import truncate_and_load
from palletwise.sources.store import FactStore


def missing_rows(fact: DataFrame, snapshot: DataFrame, quarantine: DataFrame, keys: Sequence[str], date_col: str, lo: int,
                 hi: int, today: dt.date) -> DataFrame:
    """Fact rows of the window that neither the snapshot nor the quarantine has by key, as quarantine rows dated ``today``.

    NULL keys never match: such rows are quarantined on every run and never deleted.
    """
    candidates = merge_insert_only(snapshot, fact.filter(F.col(date_col).between(lo, hi)), keys)
    new_rows = merge_insert_only(quarantine, candidates, keys).withColumn("quarantine_date", date_literal(today))
    return new_rows.select(*quarantine.columns)


def without_quarantined(fact: DataFrame, quarantine: DataFrame, keys: Sequence[str], date_col: str, today: dt.date) -> DataFrame:
    """The fact less the rows that a quarantine row dated ``today`` equals in key and maintenance date."""
    return delete_using(fact, quarantine.filter(F.col("quarantine_date") == date_literal(today)), [*keys, date_col])


def quarantine_missing(fact: DataFrame, snapshot: DataFrame, quarantine: DataFrame, keys: Sequence[str],
                       date_col: str, lo: int, hi: int, today: dt.date) -> tuple[DataFrame, DataFrame]:
    """(new quarantine rows, fact after the delete); ``snapshot`` must carry the fact's key columns."""
    new_rows = missing_rows(fact, snapshot, quarantine, keys, date_col, lo, hi, today)
    return new_rows, without_quarantined(fact, quarantine.unionByName(new_rows), keys, date_col, today)


def empty_quarantine(fact: DataFrame) -> DataFrame:
    return fact.limit(0).withColumn("quarantine_date", F.lit(None).cast("date"))


QUARANTINE_COLUMNS = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "license_id", "rrn",
                      "sourcedbms", "location_quantity", "last_matinenance_date", "last_maintenance_time",
                      "last_maintenance_datetime", "quarantine_date"]


def quarantine_missing_location_history(spark: SparkSession, base: str, lo: int = config.DEFAULT_REPAIR_LO,
                                        hi: int = config.DEFAULT_REPAIR_HI,
                                        today: dt.date = config.DEFAULT_REPAIR_TODAY) -> DataFrame:
    """Quarantine location-history rows of the window that no extract record carries, then delete them.

    The quarantine table starts empty; it is written first, then the reduced fact. Returns the
    quarantine rows written.
    """
    fact = tb.read_table(spark, base, tb.LOCATION_HISTORY)
    extract = tb.read_table(spark, base, tb.LOCATION_EXTRACT)
    snapshot = extract.select(*[F.col(e).alias(k) for e, k in zip(
        ["sourcedbms", "hlpnt", "hlcus", "hllot", "hlltx", "hlloc", "hllic", "rrn"], LOCATION_KEY)])
    work = new_work_dir(spark, "location-quarantine")
    new_rows = missing_rows(fact, snapshot, empty_quarantine(fact), LOCATION_KEY, "last_matinenance_date", lo, hi, today)
    stored = truncate_and_load(new_rows, f"{work}/quarantine")
    remaining = without_quarantined(fact, stored, LOCATION_KEY, "last_matinenance_date", today)
    truncate_and_load(remaining, f"{work}/fact")
    return stored.select(*QUARANTINE_COLUMNS)


def apply_snapshot(fact: DataFrame, snapshot_rows: DataFrame, keys: Sequence[str], now: dt.datetime, clean: str,
                   newer_col: str | None = None, order: Sequence[str] = (), actor: str = config.REPAIR_ACTOR) -> DataFrame:
    """Upsert the cleaned rows of a snapshot that were maintained before the day of ``now``.

    ``clean`` is ``"unique"`` (drop every repeated key) or ``"latest"`` (keep the newest row per key by ``order``; NULL key
    parts group together, and such rows are inserted). With ``newer_col`` a matched row changes only when the
    snapshot's value is strictly later.
    """
    source = keep_unique_keys(snapshot_rows, keys) if clean == "unique" else latest_per_key(snapshot_rows, keys, order)
    source = source.filter(F.to_date("last_maintenance_datetime") < date_literal(now.date()))
    newer = f"sent.{newer_col} > held.{newer_col}" if newer_col else "true"
    return merge_upsert(fact, source.select(*fact.columns), keys, now, actor, condition=newer)


def reconcile(fact: DataFrame, snapshot_rows: DataFrame, quarantine: DataFrame, keys: Sequence[str], date_col: str, lo: int,
              hi: int, now: dt.datetime, clean: str, newer_col: str | None = None,
              order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """A full repair of fact-shaped tables: (new quarantine rows, repaired fact). ``now`` is New York time."""
    new_rows, remaining = quarantine_missing(fact, snapshot_rows, quarantine, keys, date_col, lo, hi, now.date())
    return new_rows, apply_snapshot(remaining, snapshot_rows, keys, now, clean, newer_col, order)


# Stored stock facts -----------------------------------------------------------------------

class StockRepair(NamedTuple):
    """The tables of one repair and how its snapshot is cleaned and applied."""

    fact: str
    snapshot: str
    names: dict[str, str]
    keys: list[str]
    clean: str
    newer: str | None
    order: list[str]


LOT = ["sourcedbms", "plant_id", "customer_id", "lot_id", "lot_extended_id"]
LOCATIONS = StockRepair(tb.CURRENT_LOCATIONS, tb.CURRENT_LOCATION_SNAPSHOT, CURRENT_LOCATION_MAP, [*LOT, "license_id"], "unique",
                        "last_maintenance_datetime", [])
INVENTORY = StockRepair(tb.INVENTORY, tb.INVENTORY_SNAPSHOT, INVENTORY_MAP, [*LOT, "receipt_id"], "latest", None,
                        ["last_maintenance_date", "last_maintenance_time"])


class StoredStock(NamedTuple):
    fact: DataFrame
    quarantine: DataFrame


def repair_stock(spark: SparkSession, base: str, repair: StockRepair, root: str, lo: int = config.DEFAULT_REPAIR_LO,
                 hi: int = config.DEFAULT_REPAIR_HI, now: dt.datetime = config.DEFAULT_NOW, parts: int = 32) -> StoredStock:
    """Repair the fact stored under ``root`` from the snapshot in ``base``; the first run starts from the fact in ``base``.

    The quarantine is written first, then the fact, each in one step. A run that stops between them has
    deleted nothing, and running it again finishes the work.
    """
    loaded, snapshot = tb.read_table(spark, base, repair.fact), tb.read_table(spark, base, repair.snapshot)
    store = FactStore(spark, f"{root}/fact", loaded.schema, repair.keys, parts)
    fact = store.read() if store.exists() else loaded
    rows = snapshot_rows_to_fact(snapshot, fact, repair.names)
    schema = empty_quarantine(loaded).schema
    quarantine = tb.read_or_empty(spark, f"{root}/quarantine", schema)
    missing = missing_rows(fact, rows, quarantine, repair.keys, "last_maintenance_date", lo, hi, now.date())
    missing.write.mode("append").parquet(f"{root}/quarantine")
    quarantine = spark.read.schema(schema).parquet(f"{root}/quarantine")
    remaining = without_quarantined(fact, quarantine, repair.keys, "last_maintenance_date", now.date())
    store.replace(apply_snapshot(remaining, rows, repair.keys, now, repair.clean, repair.newer, repair.order))
    return StoredStock(store.read(), quarantine)


def _told_apart(stock: StoredStock) -> DataFrame:
    return (stock.fact.withColumn("table", F.lit("fact"))
            .unionByName(stock.quarantine.withColumn("table", F.lit("quarantine")), allowMissingColumns=True))


def reconcile_locations(spark: SparkSession, base: str, root: str | None = None, lo: int = config.DEFAULT_REPAIR_LO,
                        hi: int = config.DEFAULT_REPAIR_HI, now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """Repair the current pallet locations; returns the stored fact and quarantine, told apart by ``table``."""
    return _told_apart(repair_stock(spark, base, LOCATIONS, root or new_work_dir(spark, "locations"), lo, hi, now))


def reconcile_inventory(spark: SparkSession, base: str, root: str | None = None, lo: int = config.DEFAULT_REPAIR_LO,
                        hi: int = config.DEFAULT_REPAIR_HI, now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """Repair the receipts of all lots; returns the stored fact and quarantine, told apart by ``table``."""
    return _told_apart(repair_stock(spark, base, INVENTORY, root or new_work_dir(spark, "inventory"), lo, hi, now))


def stock_differences(locations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Lots whose cases on pallets and quantity on hand disagree, lots that only one of the facts knows included.

    Both facts are summed per lot in one aggregation, where NULL customers count as equal and a missing side as 0.
    """
    zero = F.lit(0).cast("long")
    both = (locations.select(*LOT, F.col("location_quantity").alias("on_locations"), zero.alias("on_hand"))
            .unionByName(inventory.select(*LOT, zero.alias("on_locations"), F.col("quantity_on_hand").alias("on_hand"))))
    total = lambda column: F.coalesce(F.sum(column), zero).alias(column)
    lots = both.groupBy(*LOT).agg(total("on_locations"), total("on_hand"))
    return lots.withColumn("difference", F.col("on_locations") - F.col("on_hand")).filter("difference <> 0")


def nightly_stock_repair(spark: SparkSession, base: str, root: str | None = None, lo: int = config.DEFAULT_REPAIR_LO,
                         hi: int = config.DEFAULT_REPAIR_HI, now: dt.datetime = config.DEFAULT_NOW) -> DataFrame:
    """Repair both stock facts stored under ``root`` and report the lots on which they disagree."""
    root = root or new_work_dir(spark, "stock")
    locations = repair_stock(spark, base, LOCATIONS, f"{root}/locations", lo, hi, now)
    inventory = repair_stock(spark, base, INVENTORY, f"{root}/inventory", lo, hi, now)
    return stock_differences(locations.fact, inventory.fact)


def expiring_pallets(locations: DataFrame, inventory: DataFrame, day: dt.date) -> DataFrame:
    """Pallets with stock whose lot expires on or before ``day``, by the earliest date among its receipts on hand."""
    expiry = (inventory.filter("quantity_on_hand > 0 and expiration_date is not null")
              .groupBy(*LOT).agg(F.min("expiration_date").alias("expiration_date")).filter(F.col("expiration_date") <= date_literal(day)))
    pallets = locations.filter("location_quantity > 0").join(expiry, LOT)
    return pallets.select("plant_id", "location_id", "license_id", "customer_id", "lot_id", "lot_extended_id", "location_quantity",
                          "expiration_date", F.datediff("expiration_date", date_literal(day)).alias("days_left"))


def expiring_pallets_from_tables(spark: SparkSession, base: str, day: dt.date = config.DEFAULT_TODAY) -> DataFrame:
    return expiring_pallets(tb.read_table(spark, base, tb.CURRENT_LOCATIONS), tb.read_table(spark, base, tb.INVENTORY), day)
