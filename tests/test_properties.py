"""Properties: upserts are idempotent for non-NULL keys; pro-rata shares add up to the amount."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from palletwise.operators.aggregates import pro_rata
from palletwise.operators.merge import merge_upsert

NOW = dt.datetime(2025, 1, 1, 6)
SCHEMA = "k long, v long, cdw_ins_dt timestamp_ntz, cdw_ins_usr string, cdw_upd_dt timestamp_ntz, cdw_upd_usr string"

rows = st.dictionaries(st.integers(0, 20), st.integers(-5, 5), max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, rows)
def test_upsert_twice_equals_upsert_once(spark, target_rows, source_rows):
    target = spark.createDataFrame([(k, v, None, None, None, None) for k, v in target_rows.items()], SCHEMA)
    source = spark.createDataFrame([(k, v, None, None, None, None) for k, v in source_rows.items()], SCHEMA)
    once = merge_upsert(target, source, ["k"], NOW, "T")
    twice = merge_upsert(once, source, ["k"], NOW, "T")
    assert sorted(map(tuple, once.select("k", "v").collect())) == sorted(map(tuple, twice.select("k", "v").collect()))
    assert {r["k"]: r["v"] for r in once.collect()} == {**target_rows, **source_rows}


weights = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.floats(0.0, 100.0)), min_size=1, max_size=10)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(weights, st.floats(-500.0, 500.0))
def test_pro_rata_adds_up_to_the_amount(spark, parts, amount):
    df = spark.createDataFrame([(u, w, amount) for u, w in parts], "u string, w double, amount double")
    total = F.sum("w").over(Window.partitionBy("u"))
    split = df.withColumn("share", pro_rata(F.col("w"), total, F.col("amount")))
    sums = {r["u"]: (r["s"], r["t"]) for r in split.groupBy("u").agg(F.sum("share").alias("s"), F.sum("w").alias("t")).collect()}
    for s, t in sums.values():
        assert abs(s - (amount if t > 0 else 0.0)) <= 1e-6 * max(1.0, abs(amount))
