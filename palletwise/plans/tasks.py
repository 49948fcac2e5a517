"""Task intervals: durations, the valid-task filter, breaks inside tasks, and task locations.

Every costing job starts from :func:`valid_tasks`. Its rows carry ``year`` and ``month`` of
their start, and every later key includes them, so one plan can cost one month or all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import billable, code_in, is_human, trimmed
from palletwise.functions.timecalc import in_period, interval_minutes
from palletwise.operators.joins import contained_pairs, either_end_pairs, without_either_end
from palletwise.sources.tables import Warehouse

TASK_COLUMNS = ["plant_id", "customer_id", "ticket_id", "task_id", "qualifier_type", "user", "license",
                "lock_date", "lock_time", "lock_datetime", "quantity_date", "quantity_time", "quantity_datetime",
                "from_location", "to_location", "actual_quantity", "sourcedbms", "cdw_ins_dt"]

# Fields on which breaks are made distinct; containers add ticket and license.
BREAK_FIELDS = ["plant_id", "customer_id", "task_id", "qualifier_type", "user", "lock_date", "lock_time",
                "lock_datetime", "quantity_date", "quantity_time", "quantity_datetime"]
CONTAINER_FIELDS = BREAK_FIELDS + ["ticket_id", "license"]

PERIOD = ["year", "month"]
USER_KEY = ["plant_id", "user", "year", "month"]
CUSTOMER_KEY = ["plant_id", "customer_id", "user", "year", "month"]


def task_minutes() -> Column:
    return interval_minutes("lock_datetime", "quantity_datetime")


def with_period(df: DataFrame, ts: str = "lock_datetime", year: int | None = None,
                month: int | None = None) -> DataFrame:
    """Restrict to one month (when given) and add its ``year`` and ``month`` columns."""
    if year is not None and month is not None:
        return df.filter(in_period(ts, year, month)).withColumn("year", F.lit(year)).withColumn("month", F.lit(month))
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def task_durations(tasks: DataFrame) -> DataFrame:
    """Minutes and hours of every task interval, no filter."""
    minutes = task_minutes()
    return tasks.select("plant_id", "task_id", "qualifier_type", "lock_datetime", "quantity_datetime",
                        minutes.alias("task_minutes"), (minutes / 60).cast("double").alias("task_hours"))


def valid_tasks(tasks: DataFrame, year: int | None = None, month: int | None = None,
                system_users=config.SYSTEM_USERS, max_minutes: int = config.MAX_TASK_MINUTES) -> DataFrame:
    """Task rows the costing accepts: human login, 0..max_minutes long, started in the period.

    ``user`` comes back trimmed; adds ``task_minutes``, ``billable`` and the period columns.
    Without a period every month is kept and labelled by its start.
    """
    minutes = task_minutes()
    base = tasks.select(*[trimmed("user").alias("user") if c == "user" else F.col(c) for c in TASK_COLUMNS],
                        minutes.alias("task_minutes"))
    base = with_period(base, year=year, month=month)
    return (base.filter(is_human("user", system_users) & F.col("task_minutes").between(0, max_minutes))
            .withColumn("billable", billable()))


def valid_tasks_month(tasks: DataFrame, year: int, month: int) -> DataFrame:
    """The valid rows of one month in the published shape (period columns dropped)."""
    return valid_tasks(tasks, year, month).select(*TASK_COLUMNS, "task_minutes", "billable")


def invalid_task_intervals(tasks: DataFrame, system_users=config.SYSTEM_USERS,
                           max_minutes: int = config.MAX_TASK_MINUTES) -> DataFrame:
    """Human task rows dropped by the duration guard, with the reason."""
    minutes = task_minutes()
    reason = (F.when(F.col("quantity_datetime").isNull(), F.lit("no_end"))
              .when(F.col("task_minutes") < 0, F.lit("negative"))
              .when(F.col("task_minutes") > max_minutes, F.lit("over_24h")))
    out = tasks.select("plant_id", "customer_id", "task_id", "qualifier_type", trimmed("user").alias("user"),
                       "lock_datetime", "quantity_datetime", minutes.alias("task_minutes"))
    out = out.filter(is_human("user", system_users)).withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out


def break_sets(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct breaks and distinct containers among valid tasks (customer ignored)."""
    breaks = valid.filter(code_in("qualifier_type", config.BREAK_CODES)).select(
        *BREAK_FIELDS, "task_minutes", *PERIOD).distinct()
    containers = valid.filter(code_in("qualifier_type", config.CONTAINER_CODES)).select(
        *CONTAINER_FIELDS, *PERIOD).distinct()
    return breaks, containers


def break_pairs(breaks: DataFrame, containers: DataFrame) -> DataFrame:
    """(break, container) pairs of the same plant, user and period with the break inside, ends inclusive.

    Break columns are prefixed ``b_``, container columns ``c_``.
    """
    return contained_pairs(breaks, containers, ["plant_id", "user", *PERIOD])


def deduction_by_user(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*USER_KEY).agg(F.count(F.lit(1)).alias("pairs"),
                                         F.sum("b_task_minutes").alias("break_minutes"))


def break_deductions(tasks: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    valid = valid_tasks(tasks, year, month)
    breaks, containers = break_sets(valid)
    return deduction_by_user(break_pairs(breaks, containers)).select(
        "plant_id", "user", "month", "year", "pairs", "break_minutes")


def net_hours(gross: DataFrame, deduction: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(gross minutes - matching deduction) / 60, one row per gross row."""
    out = gross.join(deduction.select(*keys, "break_minutes"), keys, "left")
    return out.select(*keys, ((F.col("gross_minutes") - F.coalesce(F.col("break_minutes"), F.lit(0))) / 60)
                      .cast("double").alias(name))


def task_location_pairs(tasks: DataFrame, locations: DataFrame, year: int, month: int) -> DataFrame:
    """Valid tasks of the month paired with every location row at either end."""
    valid = valid_tasks(tasks, year, month).select("plant_id", "task_id", "customer_id", "qualifier_type", "user",
                                                   "from_location", "to_location", "task_minutes")
    pairs = either_end_pairs(valid, locations.select("plant_id", "location", "qualifier"))
    return pairs.select("plant_id", "task_id", "customer_id", "qualifier_type", "user", "from_location",
                        "to_location", "task_minutes", "location", "qualifier", "matched_end")


def tasks_without_known_location(tasks: DataFrame, locations: DataFrame, year: int, month: int) -> DataFrame:
    """Billable valid tasks whose two ends both miss the location master."""
    valid = valid_tasks(tasks, year, month).filter(F.col("billable"))
    out = without_either_end(valid, locations)
    return out.select("plant_id", "customer_id", "task_id", "qualifier_type", "user", "from_location",
                      "to_location", "lock_datetime")


# Table-level entry points -----------------------------------------------------------------

def valid_tasks_month_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                  month: int = config.DEFAULT_MONTH) -> DataFrame:
    return valid_tasks_month(Warehouse(spark, base).tasks, year, month)


def task_durations_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return task_durations(Warehouse(spark, base).tasks)


def invalid_task_intervals_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return invalid_task_intervals(Warehouse(spark, base).tasks)


def break_deductions_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                 month: int = config.DEFAULT_MONTH) -> DataFrame:
    return break_deductions(Warehouse(spark, base).tasks, year, month)


def task_location_pairs_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                    month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return task_location_pairs(wh.tasks, wh.locations, year, month)


def tasks_without_known_location_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                             month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return tasks_without_known_location(wh.tasks, wh.locations, year, month)


def late_task_arrivals(tasks: DataFrame, min_days: int = 2) -> DataFrame:
    """Per plant and month of start: task rows, rows loaded ``min_days`` or more days after they started,
    the largest delay in days and the late share, for watching the late data the hours must absorb."""
    delay = F.datediff(F.to_date("cdw_ins_dt"), F.to_date("lock_datetime"))
    out = tasks.groupBy("plant_id", F.year("lock_datetime").alias("year"), F.month("lock_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.count(F.when(delay >= min_days, F.lit(1))).alias("late_rows"),
        F.max(F.when(delay >= min_days, delay)).alias("max_days_late"))
    return out.withColumn("late_share", (F.col("late_rows") / F.col("task_rows")).cast("double"))


def late_task_arrivals_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return late_task_arrivals(Warehouse(spark, base).tasks)
