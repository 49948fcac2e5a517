"""WMS customer labour costing: hours per customer and user, and the customer wage split.

Keys are ``(plant_id, customer_id, user, year, month)``. Runs after the employee costing of the
same period, whose wage split it spreads over customers in proportion to hours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import code_in, code_not_in, is_human, trimmed
from palletwise.functions.timecalc import interval_minutes
from palletwise.operators.aggregates import groups_with_count, pro_rata
from palletwise.operators.joins import either_end_pairs, not_in_rows
from palletwise.plans.employee import (LINE_FIELDS, LINE_GROUP, double_stack_guideline_customers,
                                       double_stack_tasks_employee, employee_hours, employee_wage_allocation,
                                       flag_double_stack, monthly_wages_by_user)
from palletwise.session import new_work_dir
from palletwise.sources.sinks import stages_in
from palletwise.plans.tasks import (CUSTOMER_KEY, PERIOD, break_pairs, break_sets, net_hours, valid_tasks,
                                    with_period)
from palletwise.sources.tables import Warehouse

CUST_OUT = ["plant_id", "customer_id", "user", "month", "year"]
USER_PERIOD = ["plant_id", "user", "month", "year"]


def double_stack_tasks_customer(tasks: DataFrame, details: DataFrame, products: DataFrame, profiles: DataFrame,
                                year: int | None = None, month: int | None = None) -> DataFrame:
    """(plant, customer, user, task, period) of picks with exactly two full-pallet lines, customer rule."""
    lines = details.filter((F.col("qualifier_id") == config.PICK_CODE) & is_human("user_id")
                           & interval_minutes("lock_datetime", "quantity_datetime").between(0, config.MAX_TASK_MINUTES))
    lines = with_period(lines, year=year, month=month)
    prod = products.select(F.col("customer_id").alias("_pc"), F.col("product_id").alias("_pp"), "pallet_factor")
    full = lines.join(prod, (F.col("customer_id") == F.col("_pc")) & (F.col("product_id") == F.col("_pp"))
                      & (F.col("quantity") == F.col("pallet_factor")), "left_semi")
    groups = groups_with_count(full.select(*LINE_FIELDS, *PERIOD).distinct(), LINE_GROUP + PERIOD, 2)
    task_rows = with_period(tasks, year=year, month=month).select(
        "plant_id", "customer_id", "task_id", trimmed("user").alias("user"), *PERIOD)
    out = groups.withColumn("user", trimmed("user_id")).join(
        task_rows, ["plant_id", "customer_id", "task_id", "user", *PERIOD], "inner")
    out = out.join(double_stack_guideline_customers(profiles), "customer_id", "left_semi")
    return out.select("plant_id", "customer_id", "user", "task_id", "month", "year").distinct()


def customer_total_minutes(valid: DataFrame, locations: DataFrame) -> DataFrame:
    rows = valid.filter(F.col("billable") & code_not_in("qualifier_type", config.NON_LABOUR_CODES))
    locs = locations.filter(F.col("qualifier").isNotNull() & (F.col("qualifier") != config.BLAST_FREEZER))
    pairs = either_end_pairs(rows.select(*CUSTOMER_KEY, "to_location", "from_location", "task_minutes"),
                             locs.select("plant_id", "location"))
    return pairs.groupBy(*CUSTOMER_KEY).agg(F.sum("task_minutes").alias("gross_minutes"))


def customer_total_hours(tasks: DataFrame, locations: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Hours outside blast freezers net of breaks, from tasks and locations alone."""
    valid = valid_tasks(tasks, year, month)
    breaks = (break_pairs(*break_sets(valid)).withColumnRenamed("c_customer_id", "customer_id").groupBy(*CUSTOMER_KEY)
              .agg(F.sum("b_task_minutes").alias("break_minutes")))
    return net_hours(customer_total_minutes(valid, locations), breaks, CUSTOMER_KEY, "total_hours_cust")


def customer_case_pick_minutes(valid: DataFrame, double_stack_customer: DataFrame) -> DataFrame:
    rows = valid.filter(F.col("billable") & code_in("qualifier_type", config.CASE_PICK_CODES))
    rows = not_in_rows(rows, ["plant_id", "customer_id", "user", "task_id", *PERIOD], double_stack_customer)
    return rows.groupBy(*CUSTOMER_KEY).agg(F.sum("task_minutes").alias("gross_minutes"))


@dataclass
class CustomerHours:
    total: DataFrame
    case_pick: DataFrame

    @property
    def handling(self) -> DataFrame:
        out = self.total.join(self.case_pick, CUSTOMER_KEY, "left")
        return out.select(*CUST_OUT, (F.col("total_hours_cust") - F.coalesce("case_pick_hours_cust", F.lit(0.0)))
                          .alias("handling_hours_cust"))

    @property
    def all_hours(self) -> DataFrame:
        out = self.total.join(self.case_pick, CUSTOMER_KEY, "left")
        cp = F.coalesce("case_pick_hours_cust", F.lit(0.0))
        return out.select(*CUST_OUT, "total_hours_cust", cp.alias("case_pick_hours_cust"),
                          (F.col("total_hours_cust") - cp).alias("handling_hours_cust"))


def customer_hours(tasks: DataFrame, details: DataFrame, products: DataFrame, profiles: DataFrame,
                   locations: DataFrame, year: int | None = None, month: int | None = None,
                   double_stack_employee: DataFrame | None = None,
                   stored: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> CustomerHours:
    """Customer total and case-pick hours; both deductions come from one aggregate over the break pairs.

    ``stored(rows, name)`` may keep that deduction as a table, so that both read it.
    """
    valid = valid_tasks(tasks, year, month)
    breaks, containers = break_sets(valid)
    ds_customer = double_stack_tasks_customer(tasks, details, products, profiles, year, month)
    ds_employee = (double_stack_employee if double_stack_employee is not None
                   else double_stack_tasks_employee(tasks, details, products, profiles, year, month))
    pairs = break_pairs(breaks, flag_double_stack(containers, ds_employee))
    deduction = (pairs.withColumnRenamed("c_customer_id", "customer_id").groupBy(*CUSTOMER_KEY).agg(
        F.sum("b_task_minutes").alias("total_ded"),
        F.sum(F.when(~F.col("c__ds"), F.col("b_task_minutes"))).alias("pick_ded")))
    deduction = stored(deduction, "customer_breaks")
    total = net_hours(customer_total_minutes(valid, locations),
                      deduction.select(*CUSTOMER_KEY, F.col("total_ded").alias("break_minutes")), CUSTOMER_KEY,
                      "total_hours_cust")
    case_pick = net_hours(customer_case_pick_minutes(valid, ds_customer),
                          deduction.select(*CUSTOMER_KEY, F.col("pick_ded").alias("break_minutes")), CUSTOMER_KEY,
                          "case_pick_hours_cust")
    return CustomerHours(total, case_pick)


def _spread(hours: DataFrame, hours_col: str, wages: DataFrame, wage_col: str, out_col: str) -> DataFrame:
    """Each customer row's share of the user's hours times each of the user's wage rows."""
    total = F.sum(hours_col).over(Window.partitionBy(*USER_PERIOD))
    h = hours.withColumn("_user_total", total)
    w = wages.select(*USER_PERIOD, "account", "subaccount", F.col(wage_col).alias("_wage"))
    out = h.join(w, USER_PERIOD, "left")
    return out.select(*CUST_OUT, "account", "subaccount",
                      pro_rata(F.col(hours_col), F.col("_user_total"), F.col("_wage")).cast("double").alias(out_col))


def customer_wage_allocation(hours: CustomerHours, employee_wages: DataFrame,
                             match_accounts: bool = False) -> DataFrame:
    """Case-pick and handling wages spread over the user's customers by hours.

    The handling side drives the rows. By default the case-pick side joins on customer and user
    only, so a user with n wage accounts gets n x n rows; ``match_accounts`` also matches the
    ledger account, giving one row per account.
    """
    handling = _spread(hours.handling, "handling_hours_cust", employee_wages, "handling_wage_user",
                       "handling_cust_user_wage")
    case_pick = _spread(hours.case_pick.select(*CUST_OUT, "case_pick_hours_cust"), "case_pick_hours_cust",
                        employee_wages, "case_pick_wage_user", "case_pick_cust_user_wage")
    if match_accounts:
        keys = [*CUST_OUT, "account", "subaccount"]
        out = handling.join(case_pick, [handling[k].eqNullSafe(case_pick[k]) for k in keys], "left")
        out = out.select(*[handling[k] for k in keys], case_pick["case_pick_cust_user_wage"],
                         handling["handling_cust_user_wage"])
    else:
        out = handling.join(case_pick.drop("account", "subaccount"), CUST_OUT, "left")
    return out.select(*CUST_OUT, "account", "subaccount", "case_pick_cust_user_wage", "handling_cust_user_wage")


def customer_labour_cost(allocation: DataFrame) -> DataFrame:
    """Allocated wage per customer, plant and month."""
    out = allocation.groupBy("plant_id", "customer_id", "month", "year").agg(
        F.sum("case_pick_cust_user_wage").alias("case_pick_wage"),
        F.sum("handling_cust_user_wage").alias("handling_wage"),
        F.count_distinct("user").alias("users"))
    labour = F.coalesce("case_pick_wage", F.lit(0.0)) + F.coalesce("handling_wage", F.lit(0.0))
    return out.select("plant_id", "customer_id", "month", "year", "case_pick_wage", "handling_wage",
                      labour.alias("labour_wage"), "users")


# Table-level entry points -----------------------------------------------------------------

def _hours(spark: SparkSession, base: str, year: int | None, month: int | None) -> CustomerHours:
    wh = Warehouse(spark, base)
    return customer_hours(wh.tasks, wh.details, wh.products, wh.profiles, wh.locations, year, month,
                          stored=stages_in(new_work_dir(spark, "customer-hours")))


def _allocation(spark: SparkSession, base: str, year: int, month: int) -> DataFrame:
    """The customer wage split of one month. Stages with several readers are stored once under the work folder."""
    stored = stages_in(new_work_dir(spark, "customer-allocation"))
    wh = Warehouse(spark, base)
    tables = (wh.tasks, wh.details, wh.products, wh.profiles, wh.locations, year, month)
    employees = employee_hours(*tables, stored=stored)
    wages = stored(employee_wage_allocation(employees.shares, monthly_wages_by_user(wh.wages, wh.rf_users)), "employee_wages")
    hours = customer_hours(*tables, double_stack_employee=employees.double_stack, stored=stored)
    hours = CustomerHours(stored(hours.total, "customer_total"), stored(hours.case_pick, "customer_case_pick"))
    return customer_wage_allocation(hours, wages)


def double_stack_tasks_customer_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                            month: int = config.DEFAULT_MONTH) -> DataFrame:
    wh = Warehouse(spark, base)
    return double_stack_tasks_customer(wh.tasks, wh.details, wh.products, wh.profiles, year, month)


def _stored(spark: SparkSession, df: DataFrame, table: str, year: int, month: int, root: str | None) -> DataFrame:
    """Store the period of a monthly customer table (replacing only that year and month) and return it."""
    from palletwise.sources.sinks import store_period

    root = root or new_work_dir(spark, "customer-costing")
    return store_period(df, f"{root}/{table}", year, month)


def customer_total_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                     month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, base)
    return _stored(spark, customer_total_hours(wh.tasks, wh.locations, year, month).select(*CUST_OUT, "total_hours_cust"),
                   "customer_total_hours", year, month, root)


def customer_case_pick_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                         month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _hours(spark, base, year, month).case_pick.select(*CUST_OUT, "case_pick_hours_cust"),
                   "customer_case_pick_hours", year, month, root)


def customer_handling_hours_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                        month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _hours(spark, base, year, month).handling, "customer_handling_hours", year, month, root)


def customer_wage_allocation_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                         month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    return _stored(spark, _allocation(spark, base, year, month), "customer_wages", year, month, root)


def customer_labour_cost_from_tables(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                                     month: int = config.DEFAULT_MONTH) -> DataFrame:
    return customer_labour_cost(_allocation(spark, base, year, month))


def customer_costing_all_months(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Customer total, case-pick and handling hours of every month, each month from its own rows.

    Stored partitioned by year and month (under the work folder unless ``path`` is given).
    """
    from palletwise.session import new_work_dir
    from palletwise.sources.sinks import write_partitioned_by_period

    path = path or f"{new_work_dir(spark, 'customer-all-months')}/customer_hours"
    hours = _hours(spark, base, None, None).all_hours
    return write_partitioned_by_period(hours, path).select(*hours.columns)
