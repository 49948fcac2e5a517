"""Reports against plain versions that build every pair of rows, and the approximate pallet count against an exact one."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from palletwise.plans.reports import (approx_pallet_activity_counts, image_match_shares_from_tables, pallet_activity,
                                      pallet_activity_from_tables, report_window)
from palletwise.sources import tables as tb

TODAY = dt.date(2025, 1, 1)


def _exact(tasks):
    lo, hi = report_window(TODAY)
    rows = tasks.filter(F.col("lock_datetime").between(lo, hi) & (F.col("customer_id") != 0)
                        & F.col("qualifier_type").isin("BK", "PL", "LP"))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("plant_id", F.to_date("lock_datetime")).agg(
        F.count(F.lit(1)), F.count_distinct("license")).collect()}


def _check(approx, exact):
    assert set(approx) == set(exact)
    close = 0
    for key, (tasks, pallets) in exact.items():
        got_tasks, got = approx[key]
        assert got_tasks == tasks
        if pallets <= 20:
            assert abs(got - pallets) <= 0.5
        if pallets == 0 or abs(got - pallets) <= 0.05 * pallets:
            close += 1
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_match_exact_counts(spark, scale):
    tasks = tb.read_table(spark, data_dir(scale), tb.TASKS)
    approx = {(r["plant_id"], r["task_date"]): (r["tasks"], r["approx_pallets"])
              for r in approx_pallet_activity_counts(tasks, TODAY).collect()}
    _check(approx, _exact(tasks))


def test_approx_counts_on_a_large_group(spark):
    # Made-up: one plant-day with 20,000 licences, each moved twice.
    rows = spark.range(40000).select(
        F.lit(130).cast("long").alias("plant_id"), F.lit(5).cast("long").alias("customer_id"),
        F.lit("PL").alias("qualifier_type"), F.concat(F.lit("LIC"), (F.col("id") % 20000).cast("string")).alias("license"),
        F.lit("2024-06-01 10:00:00").cast("timestamp_ntz").alias("lock_datetime"))
    approx = {(r["plant_id"], r["task_date"]): (r["tasks"], r["approx_pallets"])
              for r in approx_pallet_activity_counts(rows, TODAY).collect()}
    _check(approx, _exact(rows))


def _minutes(start, end):
    """Minute boundaries between two times."""
    cut = lambda t: t.replace(second=0, microsecond=0)
    return None if start is None or end is None else int((cut(end) - cut(start)).total_seconds()) // 60


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _plain_activity(tasks, locations, history, plants, putaway_plants):
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)
    at = defaultdict(list)
    for number, row in enumerate(locations):
        at[row.plant_id, row.location].append(number)
    out = set()
    for automated in (False, True):
        groups = defaultdict(list)
        for t in tasks:
            minutes = _minutes(t.lock_datetime, t.quantity_datetime)
            wanted = "AUTOLOC" in t.user if automated else (t.qualifier_type in ("BK", "PL", "LP") and minutes is not None and 0 <= minutes <= 1440)
            if wanted and lo <= t.lock_datetime <= hi and t.customer_id and (plants is None or t.plant_id in plants):
                pairs = {n for end in (t.to_location, t.from_location) if end is not None for n in at[t.plant_id, end]} or {None}
                key = (t.plant_id, t.customer_id, t.user.strip(" "), t.from_location, t.to_location, t.qualifier_type, t.lock_datetime.date())
                groups[key] += [(t.license, t.actual_quantity, minutes)] * len(pairs)
        for (plant, customer, user, start, end, code, day), rows in groups.items():
            hours = _total(m for *_, m in rows)
            out.add((plant, customer, user, start, end, sum(r[0] is not None for r in rows), code, _total(r[1] for r in rows), day,
                     None if hours is None else round(hours / 60, 6)))
    groups = defaultdict(list)
    for h in history:
        time = h.last_maintenance_datetime
        if h.qualifier == "01" and time and lo <= time <= hi and (putaway_plants is None or h.plant_id in putaway_plants):
            user = h.last_maintenance_program and h.last_maintenance_program.strip(" ")
            groups[h.plant_id, h.customer_id, user, h.location_id, time.date()].append((h.license_id, h.location_quantity))
    for (plant, customer, user, end, day), rows in groups.items():
        out.add((plant, customer, user, "Blank", end, len({r[0] for r in rows} - {None}), "PW", _total(r[1] for r in rows), day, None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pallet_activity_equals_plain_version(spark, scale):
    tables = [tb.read_table(spark, data_dir(scale), name) for name in (tb.TASKS, tb.LOCATIONS, tb.LOCATION_HISTORY)]
    rows = [t.collect() for t in tables]
    short = lambda report: Counter((*r[:9], None if r[9] is None else round(r[9], 6)) for r in report.collect())
    for plants, putaway_plants in (((130, 145), (145,)), (None, None)):
        expected = _plain_activity(*rows, plants, putaway_plants)
        assert expected and short(pallet_activity(*tables, TODAY, plants, putaway_plants)) == Counter(expected)


def test_pallet_activity_replaces_its_snapshot(spark, tmp_path):
    first = pallet_activity_from_tables(spark, data_dir("sf0.001"), TODAY, target=str(tmp_path)).count()
    pallet_activity_from_tables(spark, data_dir("sf0.001"), dt.date(2020, 1, 1), target=str(tmp_path))
    assert first > 0 and spark.read.parquet(str(tmp_path)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_image_shares_equal_plain_version(spark, scale):
    window = [r for r in tb.read_table(spark, data_dir(scale), tb.IMAGE_ANALYSIS).collect()
              if dt.date(2022, 8, 28) <= r.created_date <= TODAY]
    sizes = Counter()
    pallets, counts = defaultdict(Counter), defaultdict(Counter)
    for r in window:
        white = None if r.analysis_pallet_type is None else r.analysis_pallet_type == "WHITE"
        sizes["type", white] += 1
        sizes["count", r.case_count_accepted] += 1
        pallets[r.image_id, r.created_date][r.analysis_pallet_type] += 1
        counts[r.image_id, r.created_date][r.case_count_accepted] += 1
    expected = Counter()
    for r in window:
        for kind, n in pallets[r.image_id, r.created_date].items():
            for accepted, m in counts[r.image_id, r.created_date].items():
                share = [100 * n / sizes["type", True] if kind == "WHITE" else 0, 100 * n / sizes["type", False] if kind not in (None, "WHITE") else 0,
                         100 * m / sizes["count", 1] if accepted == 1 else 0, 100 * m / sizes["count", 0] if accepted == 0 else 0]
                expected[(r.plant_id, r.image_id, r.created_date, r.created_date.strftime("%b"), r.created_date.year, *[round(v, 9) for v in share])] += 1
    got = image_match_shares_from_tables(spark, data_dir(scale), TODAY).collect()
    assert expected == Counter((*r[:5], *[round(v, 9) for v in r[5:9]]) for r in got)
    assert [r.created_date for r in got] == sorted(r.created_date for r in got)
