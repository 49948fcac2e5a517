"""Monthly costing runs: every stage of a period written to its own period-partitioned table.

Each stage's result replaces only its ``year``/``month`` partition, so a rerun of a month leaves
the same tables, an empty result clears that month, and other months stay as they are. The
customer run reads the employee wage table stored for the same period.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.timecalc import in_period
from palletwise.plans.customer import CustomerHours, customer_hours, customer_labour_cost, customer_wage_allocation
from palletwise.plans.employee import (OUT_KEY, employee_handling, employee_hours, employee_shares,
                                       employee_wage_allocation, monthly_wages_by_user)
from palletwise.session import new_work_dir
from palletwise.sources.sinks import read_period, replace_period, stages_in, store_period
from palletwise.sources.tables import Warehouse

EMPLOYEE_TABLES = ("total_hours", "case_pick_hours", "blast_freeze_hours", "handling_hours", "hour_shares",
                   "employee_wages")
CUSTOMER_TABLES = ("customer_total_hours", "customer_case_pick_hours", "customer_handling_hours", "customer_wages")


def _store(spark: SparkSession, df: DataFrame, root: str, name: str, year: int, month: int) -> DataFrame:
    replace_period(df, f"{root}/{name}", year, month)
    return read_period(spark, f"{root}/{name}", year, month)


def employee_costing_month(spark: SparkSession, wh: Warehouse, root: str, year: int, month: int) -> DataFrame:
    """Writes the six employee tables for the period; returns the stored wage split.

    Each stage is read back from its stored table by the next, which keeps every plan short.
    """
    hours = employee_hours(wh.tasks, wh.details, wh.products, wh.profiles, wh.locations, year, month,
                           stored=stages_in(new_work_dir(spark, "employee-stages")))
    total = _store(spark, hours.total.select(*OUT_KEY, "total_hours_emp"), root, "total_hours", year, month)
    case_pick = _store(spark, hours.case_pick.select(*OUT_KEY, "case_pick_hours_user"), root, "case_pick_hours", year, month)
    blast = _store(spark, hours.blast_freeze.select(*OUT_KEY, "blast_freeze_hours_user"), root, "blast_freeze_hours",
                   year, month)
    _store(spark, employee_handling(total, case_pick, blast), root, "handling_hours", year, month)
    shares = _store(spark, employee_shares(total, case_pick, blast), root, "hour_shares", year, month)
    wages = employee_wage_allocation(shares, monthly_wages_by_user(wh.wages, wh.rf_users))
    stored = _store(spark, wages, root, "employee_wages", year, month)
    return stored.select(*wages.columns)


def customer_costing_month(spark: SparkSession, wh: Warehouse, root: str, year: int, month: int) -> DataFrame:
    """Writes the four customer tables for the period from the stored employee wage split; returns the customer split."""
    hours = customer_hours(wh.tasks, wh.details, wh.products, wh.profiles, wh.locations, year, month,
                           stored=stages_in(new_work_dir(spark, "customer-stages")))
    keys = ["plant_id", "customer_id", "user", "month", "year"]
    hours = CustomerHours(
        _store(spark, hours.total.select(*keys, "total_hours_cust"), root, "customer_total_hours", year, month),
        _store(spark, hours.case_pick.select(*keys, "case_pick_hours_cust"), root, "customer_case_pick_hours", year, month))
    _store(spark, hours.handling, root, "customer_handling_hours", year, month)
    employee_wages = read_period(spark, f"{root}/employee_wages", year, month)
    split = customer_wage_allocation(hours, employee_wages)
    stored = _store(spark, split, root, "customer_wages", year, month)
    return stored.select(*split.columns)


def labour_control_totals(wages: DataFrame, employee_wages: DataFrame, customer_cost: DataFrame, year: int, month: int) -> DataFrame:
    """How much of the wages paid by each plant in a month reached activities, and how much reached customers."""
    nothing = F.lit(0.0)
    total = lambda *columns: sum((F.coalesce(c, nothing) for c in columns[1:]), F.coalesce(columns[0], nothing))
    part = lambda rows, plant, **sums: rows.select(F.col(plant).alias("plant_id"), *[sums.get(name, F.lit(0).cast(kind)).cast(kind).alias(name) for name, kind in (
        ("wages_paid", "decimal(18,2)"), ("employee_wages", "double"), ("blast_freeze_wages", "double"), ("customer_wages", "double"))])
    paid = wages.filter(in_period(F.col("person_end_date").cast("timestamp_ntz"), year, month))
    parts = (part(paid, "process_level", wages_paid=F.coalesce("wage_amount", F.lit(0)))
             .unionByName(part(employee_wages, "plant_id", blast_freeze_wages=total("blast_freeze_wage_user"),
                               employee_wages=total("case_pick_wage_user", "blast_freeze_wage_user", "handling_wage_user")))
             .unionByName(part(customer_cost, "plant_id", customer_wages=total("labour_wage"))))
    sums = [F.sum(c).alias(c) for c in parts.columns if c != "plant_id"]
    out = parts.groupBy("plant_id").agg(*sums)
    return out.select("plant_id", F.lit(month).alias("month"), F.lit(year).alias("year"), *out.columns[1:])


def month_end_labour_close(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR, month: int = config.DEFAULT_MONTH,
                           root: str | None = None) -> DataFrame:
    """Run the employee and the customer costing of a month and store its control totals beside their tables."""
    root, wh = root or new_work_dir(spark, "month-end"), Warehouse(spark, base)
    employees = employee_costing_month(spark, wh, root, year, month)
    customers = customer_labour_cost(customer_costing_month(spark, wh, root, year, month))
    totals = labour_control_totals(wh.wages, employees, customers, year, month)
    return store_period(totals, f"{root}/control_totals", year, month)


def holds_period(spark: SparkSession, path: str, year: int, month: int) -> bool:
    """Whether a stored monthly table exists and has rows of the period."""
    try:
        return not read_period(spark, path, year, month).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def wms_employee_costing_month(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                               month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "wms-costing")
    return employee_costing_month(spark, Warehouse(spark, base), root, year, month)


def wms_customer_costing_month(spark: SparkSession, base: str, year: int = config.DEFAULT_YEAR,
                               month: int = config.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    """The customer run; runs the employee run of the period first when ``root`` holds none."""
    wh = Warehouse(spark, base)
    if root is None:
        root = new_work_dir(spark, "wms-costing")
        employee_costing_month(spark, wh, root, year, month)
    elif not holds_period(spark, f"{root}/employee_wages", year, month):
        employee_costing_month(spark, wh, root, year, month)
    return customer_costing_month(spark, wh, root, year, month)
