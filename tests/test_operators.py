"""Operators against brute force: containment pairs, NOT IN nulls, period replacement, latest per key."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from palletwise.operators.joins import contained_pairs, not_in
from palletwise.operators.merge import latest_per_key
from palletwise.sources.sinks import read_period, replace_period

START = dt.datetime(2024, 3, 9, 22, 0)


def _intervals(draw_list):
    out = []
    for user, start_min, length in draw_list:
        s = START + dt.timedelta(minutes=start_min, seconds=start_min % 7 * 5)
        out.append((1, user, s, s + dt.timedelta(minutes=length, seconds=length % 3 * 10)))
    return out


interval = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3000), st.integers(0, 1440))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=1, max_size=12), st.lists(interval, min_size=1, max_size=12))
def test_contained_pairs_equal_plain_containment(spark, inner, outer):
    schema = "plant long, user string, s timestamp_ntz, e timestamp_ntz"
    i_rows, o_rows = _intervals(inner), _intervals(outer)
    i_df = spark.createDataFrame([r + (n,) for n, r in enumerate(i_rows)], schema + ", id long")
    o_df = spark.createDataFrame([r + (n,) for n, r in enumerate(o_rows)], schema + ", id long")
    got = Counter((r["b_id"], r["c_id"]) for r in contained_pairs(i_df, o_df, ["plant", "user"], "s", "e").collect())
    expected = Counter((a, b) for a, (pa, ua, sa, ea) in enumerate(i_rows) for b, (pb, ub, sb, eb) in enumerate(o_rows)
                       if pa == pb and ua == ub and sb <= sa and ea <= eb)
    assert got == expected


def test_not_in_follows_sql_null_rules(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    values = spark.createDataFrame([(2,)], "v long")
    with_null = spark.createDataFrame([(2,), (None,)], "v long")
    empty = values.limit(0)
    assert sorted(r[0] for r in not_in(df, "x", values, "v").collect()) == [1]
    assert not_in(df, "x", with_null, "v").count() == 0
    assert not_in(df, "x", empty, "v").count() == 3


def test_replace_period_keeps_other_months_and_clears_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 2024, 2), (2, 2024, 3)], "v long, year int, month int")
    replace_period(rows.filter("month = 2"), path, 2024, 2)
    replace_period(rows.filter("month = 3"), path, 2024, 3)
    replace_period(spark.createDataFrame([(5, 2024, 3)], "v long, year int, month int"), path, 2024, 3)
    assert [r[0] for r in read_period(spark, path, 2024, 3).collect()] == [5]
    assert [r[0] for r in read_period(spark, path, 2024, 2).collect()] == [1]
    replace_period(rows.limit(0), path, 2024, 3)
    assert read_period(spark, path, 2024, 3).count() == 0
    assert read_period(spark, path, 2024, 2).count() == 1


def test_latest_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 9), ("k", 5, 1), ("k", 7, 0), ("j", None, 3), (None, 1, 1), (None, 2, 2)],
                               "k string, d int, t int")
    got = {r["k"]: (r["d"], r["t"]) for r in latest_per_key(df, ["k"], ["d", "t"]).collect()}
    assert got == {"k": (7, 0), "j": (None, 3), None: (2, 2)}


def test_update_only_merge_inserts_nothing(spark):
    from palletwise.operators.merge import merge_update_only

    target = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), (None, 3.0, "z")], "k string, v double, w string")
    source = spark.createDataFrame([("a", 10.0), ("c", 30.0), (None, 99.0)], "k string, v double")
    got = sorted((r["k"] or "", r["v"], r["w"]) for r in merge_update_only(target, source, ["k"], ["v"]).collect())
    assert got == [("", 3.0, "z"), ("a", 10.0, "x"), ("b", 2.0, "y")]
