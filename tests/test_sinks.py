"""Table creation and evolution, views, and snapshot sinks."""

import decimal

import pytest
from pyspark.sql import functions as F

from palletwise.sources.sinks import (add_column, create_table_as, create_typed_table, create_view, read_period, replace_period,
                                      truncate_and_load)


def test_typed_table_gains_a_nullable_column(spark, tmp_path):
    path = str(tmp_path / "hello_world")
    create_typed_table(spark, "hello_world", path, "first_name STRING, last_name STRING")
    spark.sql("INSERT INTO hello_world VALUES ('Ada', 'Byron')")
    add_column(spark, "hello_world", "age", "DECIMAL(38,0)")
    spark.sql("INSERT INTO hello_world VALUES ('Alan', 'Turing', 41)")
    rows = {r["first_name"]: r["age"] for r in spark.table("hello_world").collect()}
    assert rows == {"Ada": None, "Alan": decimal.Decimal(41)}
    assert dict(spark.table("hello_world").dtypes)["age"] == "decimal(38,0)"
    spark.sql("DROP TABLE hello_world")


def test_views_and_snapshots_replace_their_rows(spark, tmp_path):
    first = spark.createDataFrame([(1,), (2,)], "v long")
    view = create_view(first, "numbers_view")
    assert sorted(r[0] for r in view.collect()) == [1, 2]
    create_view(first.filter("v = 2"), "numbers_view")
    assert [r[0] for r in spark.table("numbers_view").collect()] == [2]
    path = str(tmp_path / "snap")
    create_table_as(first, path)
    assert truncate_and_load(first.filter("v = 1"), path).count() == 1


def test_a_failed_write_keeps_the_old_month(spark, tmp_path):
    path = str(tmp_path / "hours")
    rows = spark.createDataFrame([(1, 2024, 2), (2, 2024, 2)], "v long, year int, month int")
    replace_period(rows, path, 2024, 2)
    broken = rows.withColumn("v", F.when(F.col("v") < 2, F.col("v")).otherwise(F.raise_error(F.lit("made up to fail")).cast("long")))
    with pytest.raises(Exception, match="made up to fail"):
        replace_period(broken, path, 2024, 2)
    assert sorted(r.v for r in read_period(spark, path, 2024, 2).collect()) == [1, 2]
