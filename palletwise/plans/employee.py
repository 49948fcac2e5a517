"""WMS employee labour costing: total, case-pick, blast-freeze and handling hours, shares, wages.

Each function takes DataFrames and returns a lazy DataFrame keyed by
``(plant_id, user, year, month)``. With ``year``/``month`` set the job costs one month; with
both ``None`` every month of the task history is costed in the same single plan, each month
from its own rows only (the period is part of every join and grouping key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import code_in, code_not_in, guarded_pct, is_human, trimmed
from palletwise.functions.timecalc import in_period, interval_minutes, ntz_literal
from palletwise.operators.aggregates import groups_with_count
from palletwise.operators.joins import either_end_pairs
from palletwise.plans.tasks import (PERIOD, USER_KEY, break_pairs, break_sets, deduction_by_user, net_hours,
                                    valid_tasks, with_period)
from palletwise.sources.tables import Warehouse

LINE_FIELDS = ["plant_id", "customer_id", "user_id", "task_id", "cube", "sequence_number", "inbound_license",
               "rrn", "product_id", "lock_date", "lock_datetime"]
LINE_GROUP = ["plant_id", "customer_id", "user_id", "task_id", "lock_date"]

OUT_KEY = ["plant_id", "user", "month", "year"]


def _line_minutes_ok(details: DataFrame) -> DataFrame:
    return details.filter(is_human("user_id")
                          & interval_minutes("lock_datetime", "quantity_datetime").between(0, config.MAX_TASK_MINUTES))


def double_stack_guideline_customers(profiles: DataFrame) -> DataFrame:
    return profiles.filter(trimmed("guideline") == config.DOUBLE_STACK_GUIDELINE).select("customer_id").distinct()


def full_pallet_match(details: DataFrame, products: DataFrame) -> DataFrame:
    """Detail rows whose quantity equals the pallet factor of their product (one row per match)."""
    prod = products.select(F.col("customer_id").alias("_pc"), F.col("product_id").alias("_pp"), "pallet_factor")
    cond = ((F.col("customer_id") == F.col("_pc")) & (F.col("product_id") == F.col("_pp"))
            & (F.col("quantity") == F.col("pallet_factor")))
    return details.join(prod, cond, "inner").drop("_pc", "_pp")


def full_pallet_lines(details: DataFrame, products: DataFrame, year: int, month: int) -> DataFrame:
    """BP lines of the month that carried a full pallet, one row per matching product row."""
    lines = details.filter((F.col("qualifier_id") == config.PICK_CODE) & in_period("lock_datetime", year, month))
    return full_pallet_match(lines, products).select(
        "plant_id", "customer_id", "user_id", "task_id", "sequence_number", "rrn", "product_id", "quantity",
        "lock_datetime", "pallet_factor")


def double_stack_tasks_employee(tasks: DataFrame, details: DataFrame, products: DataFrame, profiles: DataFrame,
                                year: int | None = None, month: int | None = None) -> DataFrame:
    """Task ids (with their period) of picks that moved two full pallets, by the employee rule.

    Two distinct valid BP lines in a (plant, customer, login, task, day) group; a BP task row
    of the same month number; a double-stack customer; and one full-pallet line of the year.
    """
    lines = _line_minutes_ok(details.filter(F.col("qualifier_id") == config.PICK_CODE))
    lines = with_period(lines.select(*LINE_FIELDS), year=year, month=month).distinct()
    groups = groups_with_count(lines, LINE_GROUP + PERIOD, 2)

    bp_tasks = (tasks.filter(F.col("qualifier_type") == config.PICK_CODE)
                .select("plant_id", "customer_id", "task_id", F.month("lock_datetime").alias("month")).distinct())
    year_details = details
    if year is not None:
        year_details = details.filter((F.col("lock_datetime") >= ntz_literal(dt.datetime(year, 1, 1)))
                                      & (F.col("lock_datetime") < ntz_literal(dt.datetime(year + 1, 1, 1))))
    full = (full_pallet_match(_line_minutes_ok(year_details), products)
            .select("plant_id", "customer_id", "task_id", F.year("lock_datetime").alias("year")).distinct())
    out = (groups.join(bp_tasks, ["plant_id", "customer_id", "task_id", "month"], "left_semi")
           .join(double_stack_guideline_customers(profiles), "customer_id", "left_semi")
           .join(full, ["plant_id", "customer_id", "task_id", "year"], "left_semi"))
    return out.select("task_id", *PERIOD).distinct()


def total_minutes(valid: DataFrame) -> DataFrame:
    """Gross minutes of billable labour tasks per user (codes RO, PA, RA and NULL left out)."""
    rows = valid.filter(F.col("billable") & code_not_in("qualifier_type", config.NON_LABOUR_CODES))
    return rows.groupBy(*USER_KEY).agg(F.sum("task_minutes").alias("gross_minutes"))


def flag_double_stack(df: DataFrame, double_stack: DataFrame) -> DataFrame:
    """Adds ``_ds``: the row's task id is a double-stack task of its period (task ids only, any plant)."""
    flags = double_stack.select("task_id", *PERIOD).distinct().withColumn("_ds", F.lit(True))
    return df.join(flags, ["task_id", *PERIOD], "left").withColumn("_ds", F.coalesce("_ds", F.lit(False)))


def _minutes_at_blast_freezers(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Billable minutes per user, once for each blast-freezer location at either end of a task."""
    rows = valid.filter("billable").select(*USER_KEY, "to_location", "from_location", "task_minutes")
    freezers = locations.filter(F.col("qualifier") == config.BLAST_FREEZER).select("plant_id", "location")
    return either_end_pairs(rows, freezers).groupBy(*USER_KEY).agg(F.sum("task_minutes").alias("at_blast"))


def employee_blast_freeze_hours(tasks: DataFrame, locations: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Hours at blast freezers and of special processing, from tasks and locations alone."""
    valid = valid_tasks(tasks, year, month)
    special = valid.filter(F.col("billable") & (F.col("qualifier_type") == config.SPECIAL_PROCESS_CODE))
    special = special.groupBy(*USER_KEY).agg(F.sum("task_minutes").alias("special"))
    frame = _minutes_at_blast_freezers(valid, locations).join(special, USER_KEY, "full_outer")
    return _blast_freeze_hours(frame).select(*OUT_KEY, "blast_freeze_hours_user")


def _blast_freeze_hours(frame: DataFrame) -> DataFrame:
    """Both kinds of minutes as hours; equal sums count once."""
    a, b = F.col("at_blast"), F.col("special")
    minutes = F.when(a.isNull(), b).when(b.isNull(), a).when(a == b, a).otherwise(a + b)
    return frame.filter(a.isNotNull() | b.isNotNull()).select(*USER_KEY, (minutes / 60).cast("double").alias("blast_freeze_hours_user"))


def _hours_frame(valid: DataFrame, double_stack: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (plant, user, period) with every gross and deduction measure of the month.

    A single conditional aggregate gives total, case-pick and SP minutes; one aggregate over the
    break pairs gives the deduction with all containers and with double-stack containers left
    out; blast-freezer minutes come from the location pairing. Three shuffles of task-sized data
    instead of one set per measure.
    """
    flagged = flag_double_stack(valid, double_stack)
    bill, minutes = F.col("billable"), F.col("task_minutes")
    gross = flagged.groupBy(*USER_KEY).agg(
        F.sum(F.when(bill & code_not_in("qualifier_type", config.NON_LABOUR_CODES), minutes)).alias("total_gross"),
        F.sum(F.when(bill & code_in("qualifier_type", config.CASE_PICK_CODES) & ~F.col("_ds"), minutes)).alias("pick_gross"),
        F.sum(F.when(bill & (F.col("qualifier_type") == config.SPECIAL_PROCESS_CODE), minutes)).alias("special"))
    breaks, containers = break_sets(valid)
    pairs = break_pairs(breaks, flag_double_stack(containers, double_stack))
    deduction = pairs.groupBy(*USER_KEY).agg(
        F.sum("b_task_minutes").alias("total_ded"),
        F.sum(F.when(~F.col("c__ds"), F.col("b_task_minutes"))).alias("pick_ded"))
    return gross.join(deduction, USER_KEY, "left").join(_minutes_at_blast_freezers(valid, locations), USER_KEY, "left")


@dataclass
class EmployeeHours:
    """The hour tables of one costing run, all keyed by (plant_id, user, month, year).

    ``frame`` holds every measure per user and period; the tables are projections of it.
    """

    frame: DataFrame
    double_stack: DataFrame

    @property
    def total(self) -> DataFrame:
        f = self.frame.filter(F.col("total_gross").isNotNull())
        return f.select(*USER_KEY, ((F.col("total_gross") - F.coalesce("total_ded", F.lit(0))) / 60)
                        .cast("double").alias("total_hours_emp"))

    @property
    def case_pick(self) -> DataFrame:
        f = self.frame.filter(F.col("pick_gross").isNotNull())
        return f.select(*USER_KEY, ((F.col("pick_gross") - F.coalesce("pick_ded", F.lit(0))) / 60)
                        .cast("double").alias("case_pick_hours_user"))

    @property
    def blast_freeze(self) -> DataFrame:
        return _blast_freeze_hours(self.frame)

    def _activities(self) -> DataFrame:
        f = self.frame.filter(F.col("total_gross").isNotNull())
        a, b = F.col("at_blast"), F.col("special")
        blast = F.when(a.isNull() & b.isNull(), F.lit(None)).when(a.isNull(), b).when(b.isNull(), a) \
            .when(a == b, a).otherwise(a + b)
        total = ((F.col("total_gross") - F.coalesce("total_ded", F.lit(0))) / 60).cast("double")
        pick = F.when(F.col("pick_gross").isNotNull(),
                      ((F.col("pick_gross") - F.coalesce("pick_ded", F.lit(0))) / 60).cast("double"))
        cp = F.coalesce(pick, F.lit(0.0))
        bf = F.coalesce((blast / 60).cast("double"), F.lit(0.0))
        return f.select(*OUT_KEY, cp.alias("case_pick_hours_user"), bf.alias("blast_freeze_hours_user"),
                        (total - cp - bf).alias("handling_hours_user"), total.alias("total_hours_emp"))

    @property
    def handling(self) -> DataFrame:
        return self._activities().select(*OUT_KEY, "handling_hours_user")

    @property
    def shares(self) -> DataFrame:
        out = self._activities()
        return out.select("*",
                          guarded_pct("case_pick_hours_user", "total_hours_emp").alias("case_pick_user_hours_pct"),
                          guarded_pct("blast_freeze_hours_user", "total_hours_emp").alias("blast_freeze_user_hours_pct"),
                          guarded_pct("handling_hours_user", "total_hours_emp").alias("handling_user_hours_pct"))


def employee_hours(tasks: DataFrame, details: DataFrame, products: DataFrame, profiles: DataFrame,
                   locations: DataFrame, year: int | None = None, month: int | None = None,
                   stored: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> EmployeeHours:
    """``stored(rows, name)`` may keep the double stacks and the frame as tables, so that all their readers share them."""
    valid = valid_tasks(tasks, year, month)
    double_stack = stored(double_stack_tasks_employee(tasks, details, products, profiles, year, month), "double_stack")
    return EmployeeHours(stored(_hours_frame(valid, double_stack, locations), "employee_measures"), double_stack)


def employee_total_hours(tasks: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    valid = valid_tasks(tasks, year, month)
    breaks, containers = break_sets(valid)
    total = net_hours(total_minutes(valid), deduction_by_user(break_pairs(breaks, containers)), USER_KEY,
                      "total_hours_emp")
    return total.select(*OUT_KEY, "total_hours_emp")


def employee_handling(total: DataFrame, case_pick: DataFrame, blast: DataFrame) -> DataFrame:
    """Total less case pick less blast freeze (missing parts 0), one row per total row."""
    out = total.join(case_pick, USER_KEY, "left").join(blast, USER_KEY, "left")
    handling = (F.col("total_hours_emp") - F.coalesce(F.col("case_pick_hours_user"), F.lit(0.0))
                - F.coalesce(F.col("blast_freeze_hours_user"), F.lit(0.0)))
    return out.select(*OUT_KEY, handling.alias("handling_hours_user"))


def employee_shares(total: DataFrame, case_pick: DataFrame, blast: DataFrame) -> DataFrame:
    """The three activity hours beside the total, each also as a percentage of the total."""
    out = total.join(case_pick, USER_KEY, "left").join(blast, USER_KEY, "left")
    cp = F.coalesce(F.col("case_pick_hours_user"), F.lit(0.0))
    bf = F.coalesce(F.col("blast_freeze_hours_user"), F.lit(0.0))
    out = out.select(*OUT_KEY, cp.alias("case_pick_hours_user"), bf.alias("blast_freeze_hours_user"),
                     (F.col("total_hours_emp") - cp - bf).alias("handling_hours_user"), "total_hours_emp")
    return out.select("*",
                      guarded_pct("case_pick_hours_user", "total_hours_emp").alias("case_pick_user_hours_pct"),
                      guarded_pct("blast_freeze_hours_user", "total_hours_emp").alias("blast_freeze_user_hours_pct"),
                      guarded_pct("handling_hours_user", "total_hours_emp").alias("handling_user_hours_pct"))


def monthly_wages_by_user(wages: DataFrame, rf_users: DataFrame) -> DataFrame:
    """Wages summed per plant, employee, login, pay month and ledger account.

    Wage rows pair with login rows of the paying plant by employee number; system logins drop.
    """
    users = rf_users.select(F.col("plant_id"), F.col("employee_number"), trimmed("user").alias("user"), "user_id")
    pairs = wages.join(users, (F.col("employee_id") == F.col("employee_number"))
                       & (F.col("process_level") == F.col("plant_id")), "inner")
    pairs = pairs.filter(is_human("user"))
    return (pairs.groupBy("plant_id", "employee_id", "user", "user_id",
                          F.month("person_end_date").alias("month"), F.year("person_end_date").alias("year"),
                          F.col("dst_account").alias("account"), F.col("dst_sub_acct").alias("subaccount"))
            .agg(F.sum("wage_amount").cast("decimal(28,2)").alias("employee_monthly_wage_amount")))


def employee_wage_allocation(shares: DataFrame, monthly_wages: DataFrame) -> DataFrame:
    """Each wage row of the user's month split by the three hour percentages."""
    w = monthly_wages.select(*OUT_KEY, "account", "subaccount", F.col("employee_monthly_wage_amount").alias("_amount"))
    out = shares.join(w, OUT_KEY, "left")
    amount = F.col("_amount")

    def split(pct: str):
        return (F.col(pct) * amount / 100).cast("double")

    return out.select(
        *OUT_KEY, "account", "subaccount",
        F.coalesce("case_pick_hours_user", F.lit(0.0)).alias("case_pick_hours_user"),
        F.coalesce("blast_freeze_hours_user", F.lit(0.0)).alias("blast_freeze_hours_user"),
        F.coalesce("handling_hours_user", F.lit(0.0)).alias("handling_hours_user"),
        F.coalesce("total_hours_emp", F.lit(0.0)).alias("total_hours_emp"),
        split("case_pick_user_hours_pct").alias("case_pick_wage_user"),
        split("blast_freeze_user_hours_pct").alias("blast_freeze_wage_user"),
        split("handling_user_hours_pct").alias("handling_wage_user"),
        F.coalesce(amount, F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("employee_monthly_wage_amount"))


def unallocated_wages(wages: DataFrame, rf_users: DataFrame) -> DataFrame:
    """Wage rows with no human login at the paying plant, and why."""
    logins = (rf_users.groupBy(F.col("employee_number").alias("_emp"), F.col("plant_id").alias("_plant"))
              .agg(F.max(is_human("user").cast("int")).alias("_human")))
    out = wages.join(logins, (F.col("employee_id") == F.col("_emp")) & (F.col("process_level") == F.col("_plant")), "left")
    out = out.filter(F.col("_human").isNull() | (F.col("_human") == 0))
    reason = F.when(F.col("_human").isNull(), F.lit("no_user")).otherwise(F.lit("system_user"))
    return out.select("employee_id", "process_level", "person_end_date", F.month("person_end_date").alias("month"),
                      F.year("person_end_date").alias("year"), "dst_account", "dst_sub_acct", "wage_amount",
                      reason.alias("reason"))


def wages_without_hours(monthly_wages: DataFrame, shares: DataFrame, year: int, month: int) -> DataFrame:
    """Monthly wage rows of the period whose login has no costed hours at that plant: the split never uses them."""
    period = monthly_wages.filter((F.col("year") == year) & (F.col("month") == month))
    return period.join(shares.select(*OUT_KEY), OUT_KEY, "left_anti").select(*monthly_wages.columns)


def plant_activity_hours(shares: DataFrame) -> DataFrame:
    """Labour mix per plant and month over all users."""
    return shares.groupBy("plant_id", "month", "year").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_hours_emp").alias("total_hours"),
        F.sum("case_pick_hours_user").alias("case_pick_hours"),
        F.sum("blast_freeze_hours_user").alias("blast_freeze_hours"),
        F.sum("handling_hours_user").alias("handling_hours"))


# Table-level entry points -----------------------------------------------------------------

def _stored(spark: SparkSession, df: DataFrame, table: str, year: int, month: int, root: str | None) -> DataFrame:
    """Store the period of a monthly table (replacing only that year and month) and return it."""
    from palletwise.session import new_work_dir
    from palletwise.sources.sinks import store_period

    root = root or new_work_dir(spark, "employee-costing")
    return store_period(df, f"{root}/{table}", year, month)


def _hours(spark: SparkSession, base: str, year: int | None, month: int | None) -> EmployeeHours:
    wh = Warehouse(spark, base)
    return employee_hours(wh.tasks, wh.details, wh.products, wh.profiles, wh.locations, year, month)


def employee_total_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                     month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    """Net hours of the period, stored in the monthly total-hours table under ``root``."""
    return _stored(spark, employee_total_hours(Warehouse(spark, base).tasks, year, month), "total_hours", year, month,
                   root)


def double_stack_tasks_employee_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                            month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return double_stack_tasks_employee(wh.tasks, wh.details, wh.products, wh.profiles, year, month).select("task_id")


def full_pallet_lines_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                  month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return full_pallet_lines(wh.details, wh.products, year, month)


def employee_case_pick_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                         month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _hours(spark, base, year, month).case_pick.select(*OUT_KEY, "case_pick_hours_user"),
                   "case_pick_hours", year, month, root)


def employee_blast_freeze_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                            month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, base)
    return _stored(spark, employee_blast_freeze_hours(wh.tasks, wh.locations, year, month), "blast_freeze_hours", year, month, root)


def employee_handling_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                        month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _hours(spark, base, year, month).handling, "handling_hours", year, month, root)


def employee_hour_shares_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                     month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _hours(spark, base, year, month).shares, "hour_shares", year, month, root)


def monthly_wages_by_user_from_tables(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return monthly_wages_by_user(wh.wages, wh.rf_users)


def employee_wage_allocation_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                         month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, base)
    shares = _hours(spark, base, year, month).shares
    split = employee_wage_allocation(shares, monthly_wages_by_user(wh.wages, wh.rf_users))
    return _stored(spark, split, "employee_wages", year, month, root)


def wages_without_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                    month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return wages_without_hours(monthly_wages_by_user(wh.wages, wh.rf_users), _hours(spark, base, year, month).shares,
                               year, month)


def unallocated_wages_from_tables(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return unallocated_wages(wh.wages, wh.rf_users)


def plant_activity_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                     month: int = config.DEFAULT_MONTH) -> DataFrame:
    return plant_activity_hours(_hours(spark, base, year, month).shares)


def wms_costing_all_months(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Hour shares of every month in the task history, each month costed from its own rows.

    Stored partitioned by year and month (under the work folder unless ``path`` is given).
    """
    from palletwise.session import new_work_dir
    from palletwise.sources.sinks import write_partitioned_by_period

    path = path or f"{new_work_dir(spark, 'wms-all-months')}/hour_shares"
    shares = _hours(spark, base, None, None).shares
    return write_partitioned_by_period(shares, path).select(*shares.columns)
