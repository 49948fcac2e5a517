"""Shifts against a plain version that walks over every second's owner; the demand forecast against a plain repeat."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from palletwise.functions.timecalc import seconds_between
from palletwise.plans.labour import daily_demand, labour_demand_forecast, shift_utilisation
from palletwise.plans.tasks import valid_tasks
from palletwise.sources import tables as tb

GAP = dt.timedelta(minutes=240)


def _covered(spans):
    """Seconds under at least one span."""
    total, reached = 0.0, None
    for start, end in sorted(spans):
        start = start if reached is None else max(start, reached)
        total += max((end - start).total_seconds(), 0)
        reached = end if reached is None else max(end, reached)
    return total


def _plain_shifts(tasks):
    people = defaultdict(dict)
    for t in tasks:
        people[t.plant_id, t.user][t.task_id] = (t.lock_datetime, max(t.lock_datetime, t.quantity_datetime), t.qualifier_type in ("BR", "LU"))
    out = {}
    for person, own in people.items():
        shifts = []
        for task in sorted(own.values()):
            if shifts and task[0] <= max(end for _, end, _ in shifts[-1]) + GAP:
                shifts[-1].append(task)
            else:
                shifts.append([task])
        for shift in shifts:
            start, end = min(s for s, _, _ in shift), max(e for _, e, _ in shift)
            everything, breaks = _covered([s[:2] for s in shift]), _covered([s[:2] for s in shift if s[2]])
            out[(*person, start)] = (end, len(shift), everything - breaks, breaks, (end - start).total_seconds() - everything)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shifts_equal_plain_version(spark, scale):
    tasks = tb.read_table(spark, data_dir(scale), tb.TASKS)
    expected = _plain_shifts(valid_tasks(tasks).collect())
    got = {(r.plant_id, r.user, r.shift_start): tuple(r)[3:] for r in shift_utilisation(tasks).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == expected[k][:2] and got[k][2:] == pytest.approx(expected[k][2:], abs=1e-5) for k in got)


def test_seconds_do_not_depend_on_the_session_zone(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:00.25' AS a, TIMESTAMP_NTZ'2024-03-11 03:00:01' AS b")
    assert row.select(seconds_between("a", "b")).first()[0] == 86400 + 5400 + 0.75


def test_forecast_beats_a_plain_repeat_and_ignores_later_rows(spark):
    tasks, first = tb.read_table(spark, data_dir("sf0.01"), tb.TASKS), dt.date(2024, 12, 1)
    forecast = {(r.plant_id, r.day): r.forecast_minutes for r in labour_demand_forecast(tasks, first).collect()}
    demand = {(r.plant_id, r.day): r.minutes for r in daily_demand(tasks).collect()}
    known = tasks.filter(F.col("cdw_ins_dt") < dt.datetime(2024, 12, 1))
    before = {(r.plant_id, r.day): r.minutes for r in daily_demand(known).collect()}
    assert len(forecast) == 28 * len({plant for plant, _ in before})
    last = lambda day: day - dt.timedelta(7 * ((day - first).days // 7 + 1))
    error = sum(abs(minutes - demand.get(key, 0)) for key, minutes in forecast.items())
    repeated = sum(abs(before.get((plant, last(day)), 0) - demand.get((plant, day), 0)) for plant, day in forecast)
    assert 0 < error < repeated
    assert {(r.plant_id, r.day): r.forecast_minutes for r in labour_demand_forecast(known, first).collect()} == forecast
