"""Rows that are easy to lose or misjudge: NULL keys, unreadable logs, small groups, backward intervals."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from palletwise.operators.joins import contained_pairs
from palletwise.plans import repairs
from palletwise.plans.ewm import KEY, ewm_hour_shares
from palletwise.plans.reports import approx_pallet_activity_counts
from palletwise.sources.store import FactStore


def test_both_ends_must_lie_inside(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 8, 0, s)
    schema = "k long, lock_datetime timestamp, quantity_datetime timestamp"
    inner = spark.createDataFrame([(1, at(30), at(20)), (1, at(30), at(5)), (1, at(50), at(20))], schema)
    outer = spark.createDataFrame([(1, at(10), at(40))], schema)
    got = contained_pairs(inner, outer, ["k"]).collect()
    assert [(r.b_lock_datetime, r.b_quantity_datetime) for r in got] == [(at(30), at(20))]


def test_an_unreadable_log_is_not_an_empty_store(spark, tmp_path):
    store = lambda: FactStore(spark, str(tmp_path / "fact"), StructType(), ["k"])
    assert store().applied() == []
    (tmp_path / "fact" / "log").mkdir(parents=True)
    (tmp_path / "fact" / "log" / "part-0.parquet").write_bytes(b"no parquet")
    with pytest.raises(Exception):
        store().applied()


def test_small_groups_are_counted_exactly(spark):
    day = dt.datetime(2024, 6, 1)
    rows = spark.range(20_000 * 20).selectExpr(
        "cast(id div 20 as long) plant_id", "1L customer_id", "'PL' qualifier_type", "cast(id as string) license",
        f"timestamp'{day}' lock_datetime")
    assert approx_pallet_activity_counts(rows, dt.date(2025, 1, 1)).where("abs(approx_pallets - 20) > 0.5").count() == 0


def test_users_without_a_total_have_no_shares(spark):
    def hours(column, rows):
        return spark.createDataFrame([(1, u, 1, 2024, h) for u, h in rows], f"plant_id long, user string, month int, year int, {column} double").select(*KEY, column)

    got = ewm_hour_shares(hours("total_hours_emp", [("a", 2.0)]), hours("case_pick_hours_user", [("a", 1.0), ("b", 1.0)]),
                          hours("blast_freeze_hours_user", []), hours("handling_hours_user", [("a", 1.0)])).collect()
    assert [r["user"] for r in got] == ["a"]


def test_repair_keeps_snapshot_rows_with_a_null_key(spark):
    now = dt.datetime(2025, 1, 1)
    schema = ("a long, b long, last_matinenance_date int, last_maintenance_datetime timestamp, cdw_ins_dt timestamp, cdw_ins_usr string,"
              "cdw_upd_dt timestamp, cdw_upd_usr string")
    row = lambda a, b, day: (a, b, 241200 + day, dt.datetime(2024, 12, day), None, None, None, None)
    fact = spark.createDataFrame([row(1, 1, 1)], schema)
    snapshot = spark.createDataFrame([row(1, 1, 2), row(2, None, 3), row(2, None, 4)], schema)
    _, repaired = repairs.reconcile(fact, snapshot, repairs.empty_quarantine(fact), ["a", "b"], "last_matinenance_date", 241231, 241231,
                                    now, "latest", None, order=["last_matinenance_date"])
    assert sorted((r.a, r.b or 0, r.last_matinenance_date) for r in repaired.collect()) == [(1, 1, 241202), (2, 0, 241204)]
