"""Labour figures beside the monthly costing: shifts, pace, demand, and the work spent on order tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import code_in, code_not_in
from palletwise.functions.timecalc import date_literal, ntz_literal, seconds_between
from palletwise.plans.loads import load_order_history
from palletwise.plans.tasks import valid_tasks
from palletwise.sources import tables as tb

PERSON = ["plant_id", "user"]


def shift_utilisation(tasks: DataFrame, gap: int = config.SHIFT_GAP) -> DataFrame:
    """Each person's shifts with the time spent on work, on breaks and on nothing.

    A task belongs to the running shift if it starts at most ``gap`` minutes after the latest end so far. Time under
    several tasks counts once, and as a break if one of them is a break.
    """
    once = valid_tasks(tasks).dropDuplicates(["plant_id", "task_id"]).select(
        *PERSON, F.col("lock_datetime").alias("start"), F.greatest("lock_datetime", "quantity_datetime").alias("end"),
        code_in("qualifier_type", config.BREAK_CODES).alias("is_break"))
    ordered = Window.partitionBy(*PERSON).orderBy("start", "end")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    seen = once.withColumns({"reached": F.max("end").over(before), "break_reached": F.max(F.when(F.col("is_break"), F.col("end"))).over(before)})
    # what a task adds to the time covered by those before it
    added = lambda reached: F.greatest(seconds_between(F.greatest("start", reached), "end"), F.lit(0.0))
    opens = F.col("reached").isNull() | (F.col("start") > F.col("reached") + F.expr(f"INTERVAL '{gap}' MINUTE"))
    marked = seen.withColumns({"shift": F.sum(opens.cast("int")).over(ordered), "covered": added("reached"),
                               "rest": F.when(F.col("is_break"), added("break_reached")).otherwise(0.0)})
    shifts = marked.groupBy(*PERSON, "shift").agg(
        F.min("start").alias("shift_start"), F.max("end").alias("shift_end"), F.count(F.lit(1)).alias("tasks"),
        F.sum("covered").alias("covered"), F.sum("rest").alias("break_seconds"))
    return shifts.select(*PERSON, "shift_start", "shift_end", "tasks", (F.col("covered") - F.col("break_seconds")).alias("work_seconds"),
                         "break_seconds", (seconds_between("shift_start", "shift_end") - F.col("covered")).alias("idle_seconds"))


def employee_performance(tasks: DataFrame) -> DataFrame:
    """Each person's monthly minutes against the plant's mean for the same codes; over 100 percent is faster than average."""
    work = valid_tasks(tasks).filter(F.col("billable") & code_not_in("qualifier_type", config.BREAK_CODES))
    period = ["plant_id", "year", "month"]
    done = work.groupBy(*period, "user", "qualifier_type").agg(F.count(F.lit(1)).alias("tasks"), F.sum("task_minutes").alias("minutes"))
    standard = done.groupBy(*period, "qualifier_type").agg((F.sum("minutes") / F.sum("tasks")).alias("standard"))
    measured = done.join(standard, [*period, "qualifier_type"]).groupBy("plant_id", "user", "year", "month").agg(
        F.sum("tasks").alias("tasks"), F.sum("minutes").alias("actual_minutes"), F.sum(F.col("tasks") * F.col("standard")).alias("expected_minutes"))
    pace = F.when(F.col("actual_minutes") != 0, F.col("expected_minutes") / F.col("actual_minutes") * 100)
    return measured.withColumn("performance_pct", pace)


def daily_demand(tasks: DataFrame) -> DataFrame:
    """Minutes of work, breaks left out, by plant and day of start."""
    work = valid_tasks(tasks).filter(code_not_in("qualifier_type", config.BREAK_CODES))
    return work.groupBy("plant_id", F.to_date("lock_datetime").alias("day")).agg(F.sum("task_minutes").alias("minutes"))


def labour_demand_forecast(tasks: DataFrame, first_day: dt.date = config.DEFAULT_FORECAST_DAY, days: int = 28, weeks: int = 8) -> DataFrame:
    """Minutes of work that each plant will need on each of ``days`` days.

    The forecast of a day is the mean demand of the same weekday over the last ``weeks`` weeks, or over those since the plant's first
    task. Only rows loaded before ``first_day`` count; a day without work counts as 0.
    """
    known = daily_demand(tasks.filter(F.col("cdw_ins_dt") < ntz_literal(dt.datetime.combine(first_day, dt.time()))))
    age = F.datediff(date_literal(first_day), F.col("day"))
    plants = known.groupBy("plant_id").agg(F.least(F.lit(weeks), F.greatest(F.ceil(F.max(age) / 7), F.lit(1))).alias("weeks"))
    recent = known.filter(age.between(1, 7 * weeks)).groupBy("plant_id", F.dayofweek("day").alias("weekday")).agg(F.sum("minutes").alias("minutes"))
    ahead = plants.select("*", F.explode(F.sequence(date_literal(first_day), date_literal(first_day + dt.timedelta(days - 1)))).alias("day"))
    return (ahead.withColumn("weekday", F.dayofweek("day")).join(recent, ["plant_id", "weekday"], "left")
            .select("plant_id", "day", (F.coalesce("minutes", F.lit(0)) / F.col("weeks")).cast("double").alias("forecast_minutes")))


def order_ticket_labour(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each order ticket's quantity beside the minutes people worked on it. Both sides are summed before they meet."""
    ticket = ["plant_id", "ticket_id"]
    ordered = orders.groupBy(*ticket).agg(F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("quantity"))
    worked = valid_tasks(tasks).groupBy(*ticket).agg(F.count(F.lit(1)).alias("tasks"), F.sum("task_minutes").alias("task_minutes"))
    zero = F.lit(0).cast("long")
    both = ordered.join(worked, ticket, "left").withColumns(
        {"tasks": F.coalesce("tasks", zero), "task_minutes": F.coalesce("task_minutes", zero)})
    return both.withColumn("minutes_per_unit", F.when(F.col("quantity") != 0, F.col("task_minutes") / F.col("quantity")))


# Table-level entry points -----------------------------------------------------------------

def shift_utilisation_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return shift_utilisation(tb.read_table(spark, base, tb.TASKS))


def employee_performance_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return employee_performance(tb.read_table(spark, base, tb.TASKS))


def labour_demand_forecast_from_tables(spark: SparkSession, base: str, first_day: dt.date = config.DEFAULT_FORECAST_DAY) -> DataFrame:
    return labour_demand_forecast(tb.read_table(spark, base, tb.TASKS), first_day)


def order_ticket_labour_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_ticket_labour(load_order_history(spark, base), tb.read_table(spark, base, tb.TASKS))
