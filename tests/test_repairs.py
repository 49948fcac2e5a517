"""Snapshot repair on made-up rows: quarantine, delete, then newer-only or latest-row upsert."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute_force import ship_date, stamp
from compare import data_dir
from palletwise.plans import repairs
from palletwise.sources.store import FactStore
from palletwise.plans.repairs import empty_quarantine, quarantine_missing, reconcile

TODAY = dt.date(2024, 12, 31)
NOW = dt.datetime(2024, 12, 31, 6)
SCHEMA = ("k string, v long, last_matinenance_date int, last_maintenance_time int, last_maintenance_datetime timestamp_ntz, "
          "cdw_ins_dt timestamp_ntz, cdw_ins_usr string, cdw_upd_dt timestamp_ntz, cdw_upd_usr string")


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _rows(spark, rows):
    return spark.createDataFrame([(k, v, d, t, _ts(ts) if ts else None, _ts("2024-01-01 00:00:00"), "LOAD", None, None)
                                  for k, v, d, t, ts in rows], SCHEMA)


def test_quarantine_then_delete(spark):
    fact = _rows(spark, [("a", 1, 241229, 100, "2024-12-29 01:00:00"), ("b", 2, 241229, 100, "2024-12-29 01:00:00"),
                         ("c", 3, 241201, 100, "2024-12-01 01:00:00"), (None, 4, 241229, 100, "2024-12-29 01:00:00")])
    snapshot = _rows(spark, [("a", 9, 241230, 100, "2024-12-30 01:00:00")])
    new_q, remaining = quarantine_missing(fact, snapshot, empty_quarantine(fact), ["k"], "last_matinenance_date",
                                          241228, 241229, TODAY)
    assert sorted((r["k"] or "", r["quarantine_date"]) for r in new_q.collect()) == [("", TODAY), ("b", TODAY)]
    kept = sorted((r["k"] or "") for r in remaining.collect())
    assert kept == ["", "a", "c"]
    again, _ = quarantine_missing(fact, snapshot, new_q, ["k"], "last_matinenance_date", 241228, 241229, TODAY)
    assert [r["k"] for r in again.collect()] == [None]


def test_reconcile_applies_only_newer_rows(spark):
    fact = _rows(spark, [("a", 1, 241229, 100, "2024-12-29 01:00:00"), ("b", 2, 241229, 100, "2024-12-29 01:00:00")])
    snapshot = _rows(spark, [("a", 10, 241230, 100, "2024-12-30 01:00:00"), ("b", 20, 241228, 100, "2024-12-28 01:00:00"),
                             ("n", 30, 241230, 100, "2024-12-30 01:00:00"), ("t", 40, 241231, 100, "2024-12-31 01:00:00")])
    new_q, fixed = reconcile(fact, snapshot, empty_quarantine(fact), ["k"], "last_matinenance_date", 241228, 241229,
                             NOW, "unique", "last_maintenance_datetime")
    assert new_q.count() == 0
    got = {r["k"]: (r["v"], r["cdw_upd_dt"]) for r in fixed.collect()}
    assert got == {"a": (10, NOW), "b": (2, None), "n": (30, None)}
    before = {r["k"]: r["last_maintenance_datetime"] for r in fact.collect()}
    after = {r["k"]: r["last_maintenance_datetime"] for r in fixed.collect()}
    assert all(after[k] >= before[k] for k in before)


def test_reconcile_latest_row_per_key(spark):
    fact = _rows(spark, [("a", 1, 241220, 100, "2024-12-20 01:00:00")])
    snapshot = _rows(spark, [("a", 5, 241229, 100, "2024-12-29 01:00:00"), ("a", 6, 241229, 200, "2024-12-29 02:00:00"),
                             ("a", 7, 241228, 900, "2024-12-28 09:00:00")])
    _, fixed = reconcile(fact, snapshot, empty_quarantine(fact), ["k"], "last_matinenance_date", 241228, 241229,
                         NOW, "latest", None, order=["last_matinenance_date", "last_maintenance_time"])
    assert [(r["k"], r["v"], r["cdw_upd_usr"]) for r in fixed.collect()] == [("a", 6, "ADF_FIX")]
    assert fixed.filter(F.col("cdw_ins_usr") == "LOAD").count() == 1


def test_nightly_repair_balances_and_a_later_run_adds_only_new_rows(spark, tmp_path):
    base = data_dir("sf0.001")
    run = lambda day: repairs.nightly_stock_repair(spark, base, str(tmp_path), now=dt.datetime(2025, 1, day, 6)).collect()
    stored = lambda name, repair: FactStore(spark, f"{tmp_path}/{name}/fact", spark.read.parquet(f"{base}/{repair.fact}.parquet").schema, repair.keys)
    # rows without a customer match nothing and are quarantined by every run
    quarantined = lambda name: spark.read.parquet(f"{tmp_path}/{name}/quarantine").where("customer_id is not null").count()
    differences = run(1)
    on_locations = stored("locations", repairs.LOCATIONS).read().agg(F.sum("location_quantity")).first()[0]
    on_hand = stored("inventory", repairs.INVENTORY).read().agg(F.sum("quantity_on_hand")).first()[0]
    assert differences and sum(r.difference for r in differences) == on_locations - on_hand
    before = quarantined("locations"), quarantined("inventory")
    run(2)
    assert min(before) > 0 and (quarantined("locations"), quarantined("inventory")) == before


def test_a_stop_between_quarantine_and_fact_loses_nothing(spark, tmp_path, monkeypatch):
    base, now = data_dir("sf0.001"), dt.datetime(2025, 1, 1, 6)
    whole = repairs.repair_stock(spark, base, repairs.LOCATIONS, f"{tmp_path}/whole", now=now)
    with monkeypatch.context() as patch:
        patch.setattr(repairs.FactStore, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("made up to stop the run")))
        with pytest.raises(RuntimeError):
            repairs.repair_stock(spark, base, repairs.LOCATIONS, f"{tmp_path}/stopped", now=now)
    again = repairs.repair_stock(spark, base, repairs.LOCATIONS, f"{tmp_path}/stopped", now=now)
    assert Counter(map(tuple, again.fact.collect())) == Counter(map(tuple, whole.fact.collect()))
    keyed = lambda stock: Counter(map(tuple, stock.quarantine.where("customer_id is not null").collect()))
    assert keyed(again) == keyed(whole)


def test_inventory_dates_are_decoded(spark):
    base = data_dir("sf0.001")
    fact, snapshot = (spark.read.parquet(f"{base}/{t}.parquet") for t in (repairs.INVENTORY.fact, repairs.INVENTORY.snapshot))
    for r in repairs.snapshot_rows_to_fact(snapshot, fact, repairs.INVENTORY_MAP).collect():
        assert r.expiration_date == ship_date(r.expiration_century, r.expiration_date_numeric)
        assert r.received_date == ship_date(r.received_century, r.received_date_numeric)
        assert r.last_maintenance_datetime == stamp(r.last_maintenance_date, r.last_maintenance_time)
