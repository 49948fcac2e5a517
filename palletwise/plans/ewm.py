"""Labour costing for the second warehouse system (EWM).

EWM keeps a task header per task and separate detail tables per task family. The jobs first
normalise the families into one interval table (``ewm_task_intervals``), then cost a month as
the first system does: total hours net of contained breaks, double-stack picks, case-pick and
blast-freeze hours, handling as the remainder, percentages and the wage split. Plant is the
warehouse's account number; user is the untrimmed login name; the period and the go-live test
use the header's lock time, and a plant without a go-live date is left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import guarded_pct, is_human
from palletwise.functions.timecalc import in_period, interval_minutes
from palletwise.operators.joins import contained_pairs
from palletwise.operators.reshape import union_distinct

PICK_MASTER = 198
OPEN_PICK_MASTER = 155
KEY = ["plant_id", "user", "month", "year"]
INTERVAL_COLUMNS = ["plant_id", "user", "task_number_sysid", "task_number", "detail_code", "master_code_sysid", "month",
                    "year", "lock_datetime", "scanned_datetime", "total_hours_emp"]


@dataclass
class EwmTables:
    header: DataFrame            # task_number_sysid, task_number, warehouse_sysid, userid, task_type_sysid, task_lock_timestamp, task_completion_timestamp
    pick_detail: DataFrame       # pick_task_detail_sysid, task_number_sysid, warehouse_sysid, inventary_pallet_detail_sysid, picked_quantity, pick_scanned_timestamp, pick_completion_timestamp
    putaway_detail: DataFrame    # task_number_sysid, warehouse_sysid, customer_sysid, scanned_ts, task_completion_timestamp
    rp_detail: DataFrame         # task_number_sysid, warehouse_sysid, pick_task_detail_sysid
    misc_detail: DataFrame       # task_number_sysid, warehouse_sysid, customer_sysid
    inventory_pallet: DataFrame  # inventory_pallet_detail_sysid, warehouse_sysid, customer_sysid
    accounts: DataFrame          # account_sysid, account_number
    users: DataFrame             # userid, login_user_name, empployee_number
    detail_codes: DataFrame      # detail_code_sysid, detail_code, master_code_sysid
    products: DataFrame          # product_sysid, warehouse_sysid, pallet_factor
    golive: DataFrame            # plant_id, ewm_go_live_date


def headers(t: EwmTables, year: int, month: int, golive_inclusive: bool = False,
            golive_test: bool = True, humans_only: bool = True) -> DataFrame:
    """Headers of the month with plant, login and code, at plants that have gone live.

    ``humans_only`` drops system logins by their trimmed login name.
    """
    whse = t.accounts.select(F.col("account_sysid").alias("warehouse_sysid"), F.col("account_number").alias("plant_id"))
    users = t.users.select("userid", F.col("login_user_name").alias("user"))
    codes = t.detail_codes.select(F.col("detail_code_sysid").alias("task_type_sysid"), "detail_code", "master_code_sysid")
    h = (t.header.filter(in_period("task_lock_timestamp", year, month))
         .join(whse, "warehouse_sysid", "inner").join(users, "userid", "left").join(codes, "task_type_sysid", "left")
         .join(t.golive, "plant_id", "inner"))
    if golive_test:
        day = F.to_date("task_lock_timestamp")
        h = h.filter(day >= F.col("ewm_go_live_date") if golive_inclusive else day > F.col("ewm_go_live_date"))
    if humans_only:
        h = h.filter(is_human("user"))
    return h.withColumn("month", F.lit(month)).withColumn("year", F.lit(year))


def _code(codes, master=None):
    test = F.col("detail_code").isin(*codes)
    return test if master is None else test & (F.col("master_code_sysid") == master)


def _summed(rows: DataFrame, lock: str, end: str, group_extra: list[str]) -> DataFrame:
    """Minutes of the effective interval, guarded to 0..24 h, summed per task and interval."""
    rows = rows.withColumn("_minutes", interval_minutes(lock, end)).filter(
        F.col("_minutes").between(0, config.MAX_TASK_MINUTES))
    keys = ["plant_id", "user", "task_number_sysid", "task_number", "detail_code", "master_code_sysid", "month", "year"]
    return rows.groupBy(*keys, *group_extra, F.col(lock).alias("lock_datetime"), F.col(end).alias("scanned_datetime")).agg(
        (F.sum("_minutes") / 60).cast("double").alias("total_hours_emp")).select(*INTERVAL_COLUMNS)


def _with_pick_times(h: DataFrame, picks: DataFrame) -> DataFrame:
    p = picks.select("task_number_sysid", "warehouse_sysid", "pick_scanned_timestamp", "pick_completion_timestamp")
    return (h.join(p, ["task_number_sysid", "warehouse_sysid"], "left")
            .withColumn("_lock", F.coalesce("pick_scanned_timestamp", "task_lock_timestamp"))
            .withColumn("_end", F.coalesce("pick_completion_timestamp", "task_completion_timestamp")))


def _with_replenishment_times(h: DataFrame, t: EwmTables) -> DataFrame:
    """A row per replenishment record and pick line of the task, with the times of that pick line."""
    records = t.rp_detail.select("task_number_sysid", "warehouse_sysid")
    return _with_pick_times(h.join(records, ["task_number_sysid", "warehouse_sysid"], "left"), t.pick_detail)


def _with_misc_rows(h: DataFrame, t: EwmTables) -> DataFrame:
    """Headers repeated once per misc detail row (once when there is none)."""
    m = t.misc_detail.select("task_number_sysid", "warehouse_sysid", F.lit(1).alias("_misc"))
    return h.join(m, ["task_number_sysid", "warehouse_sysid"], "left")


def ewm_task_intervals(t: EwmTables, year: int, month: int) -> DataFrame:
    """One row per task and effective interval of the five families, minutes of repeated details summed."""
    h = headers(t, year, month)
    pick = _summed(_with_pick_times(h.filter(_code(["BP", "BK", "PL"], PICK_MASTER)), t.pick_detail),
                   "_lock", "_end", ["pick_scanned_timestamp", "pick_completion_timestamp", "task_lock_timestamp",
                                     "task_completion_timestamp"])
    pw = t.putaway_detail.select("task_number_sysid", "warehouse_sysid", "scanned_ts",
                                 F.col("task_completion_timestamp").alias("_pw_end"))
    putaway = h.filter(_code(["PW"], PICK_MASTER)).join(pw, ["task_number_sysid", "warehouse_sysid"], "left")
    putaway = _summed(putaway.withColumn("_lock", F.coalesce("scanned_ts", "task_lock_timestamp"))
                      .withColumn("_end", F.coalesce("_pw_end", "task_completion_timestamp")), "_lock", "_end", [])
    repl = _summed(_with_replenishment_times(h.filter(_code(["RP"])), t), "_lock", "_end", [])
    misc = _with_misc_rows(h.filter(_code(["BL", "SP"], PICK_MASTER)), t)
    misc = _summed(misc, "task_lock_timestamp", "task_completion_timestamp", [])
    return union_distinct(pick, putaway, repl, misc)


def _breaks(t: EwmTables, year: int, month: int, multiply: bool) -> DataFrame:
    h = headers(t, year, month).filter(_code(config.BREAK_CODES))
    if multiply:
        h = _with_misc_rows(h, t)
    else:
        h = h.dropDuplicates(["task_number_sysid", "warehouse_sysid"])
    return _summed(h, "task_lock_timestamp", "task_completion_timestamp", [])


def _deduction(breaks: DataFrame, containers: DataFrame) -> DataFrame:
    b = breaks.select("plant_id", "user", "month", "year", "lock_datetime", "scanned_datetime", "total_hours_emp")
    c = containers.select("plant_id", "user", "month", "year", "lock_datetime", "scanned_datetime").distinct()
    pairs = contained_pairs(b, c, KEY, start="lock_datetime", end="scanned_datetime")
    return pairs.groupBy(*KEY).agg(F.sum("b_total_hours_emp").alias("_ded"))


def _net(gross: DataFrame, deduction: DataFrame, name: str) -> DataFrame:
    out = gross.join(deduction, KEY, "left")
    return out.select(*KEY, (F.col("_gross") - F.coalesce("_ded", F.lit(0.0))).alias(name))


def ewm_total_hours(t: EwmTables, year: int, month: int, intervals: DataFrame | None = None) -> DataFrame:
    """Hours per user net of contained breaks; ``intervals`` are those of the month, if they are there already."""
    intervals = ewm_task_intervals(t, year, month) if intervals is None else intervals
    gross = intervals.groupBy(*KEY).agg(F.sum("total_hours_emp").alias("_gross"))
    containers = intervals.filter(_code(config.CONTAINER_CODES, PICK_MASTER))
    return _net(gross, _deduction(_breaks(t, year, month, multiply=True), containers), "total_hours_emp")


def ewm_double_stack_tasks(t: EwmTables, year: int, month: int) -> DataFrame:
    """BP picks whose lines match exactly two (distinct) products of the warehouse on pallet factor.

    Products are matched on the warehouse and pallet factor only, so this counts matching
    products, not pallets. The system-login test of this rule compares against the numeric user
    id, which never equals a system name, so system logins are not excluded here.
    """
    h = headers(t, year, month, golive_test=False, humans_only=False).filter(_code(["BP"], PICK_MASTER))
    h = h.filter(~F.trim(F.col("userid").cast("string")).isin(*config.SYSTEM_USERS))
    h = h.filter(interval_minutes("task_lock_timestamp", "task_completion_timestamp").between(0, config.MAX_TASK_MINUTES))
    picks = t.pick_detail.select("task_number_sysid", "warehouse_sysid", "inventary_pallet_detail_sysid", "picked_quantity")
    pallets = t.inventory_pallet.select(F.col("inventory_pallet_detail_sysid").alias("inventary_pallet_detail_sysid"),
                                        "warehouse_sysid", "customer_sysid")
    customers = t.accounts.select(F.col("account_sysid").alias("customer_sysid"), F.col("account_number").alias("customer_id"))
    products = (t.products.select("warehouse_sysid", "product_sysid", F.col("pallet_factor").alias("picked_quantity"))
                .distinct().groupBy("warehouse_sysid", "picked_quantity").agg(F.count(F.lit(1)).alias("_products")))
    rows = (h.join(picks, ["task_number_sysid", "warehouse_sysid"], "inner")
            .join(pallets, ["inventary_pallet_detail_sysid", "warehouse_sysid"], "left")
            .join(customers, "customer_sysid", "left"))
    lines = rows.select("plant_id", "warehouse_sysid", "customer_id", "userid", "user", "task_number_sysid",
                        "task_number", "detail_code", "master_code_sysid", "picked_quantity", "task_lock_timestamp",
                        "month", "year").distinct()
    # A line joins the number of its matching products, so the join does not grow with the catalogue.
    matched = lines.join(products, ["warehouse_sysid", "picked_quantity"], "inner")
    groups = matched.groupBy("plant_id", "customer_id", "user", "task_number", "task_lock_timestamp", "month",
                             "year").agg(F.sum("_products").alias("_n"))
    return groups.filter(F.col("_n") == 2).drop("_n")


def ewm_case_pick_hours(t: EwmTables, year: int, month: int, include_bk: bool = False,
                        double_stack: DataFrame | None = None) -> DataFrame:
    """Picking and replenishment hours without double stacks, net of breaks inside the picks."""
    double_stack = ewm_double_stack_tasks(t, year, month) if double_stack is None else double_stack
    h = headers(t, year, month)
    codes = ["BP", "PL"] + (["BK"] if include_bk else [])
    pick_rows = h.filter(_code(codes, PICK_MASTER) | _code(["OP"], OPEN_PICK_MASTER))
    pick = _summed(_with_pick_times(pick_rows, t.pick_detail), "_lock", "_end",
                   ["pick_scanned_timestamp", "pick_completion_timestamp", "task_lock_timestamp",
                    "task_completion_timestamp"])
    repl_rows = headers(t, year, month, golive_test=False).filter(_code(["RP"]))
    repl = _summed(_with_replenishment_times(repl_rows, t), "_lock", "_end", [])
    double = double_stack.select("task_number").distinct()
    work = union_distinct(pick, repl).join(double, "task_number", "left_anti")
    breaks = _breaks(t, year, month, multiply=False).join(double, "task_number", "left_anti")
    gross = work.groupBy(*KEY).agg(F.sum("total_hours_emp").alias("_gross"))
    containers = work.filter(_code(config.CONTAINER_CODES, PICK_MASTER))
    return _net(gross, _deduction(breaks, containers), "case_pick_hours_user")


def ewm_blast_freeze_hours(t: EwmTables, year: int, month: int) -> DataFrame:
    """BL (master 198) and SP hours per user from go-live day on; the two are not summed together."""
    h = _with_misc_rows(headers(t, year, month, golive_inclusive=True), t)
    h = h.withColumn("_minutes", interval_minutes("task_lock_timestamp", "task_completion_timestamp")).filter(
        F.col("_minutes").between(0, config.MAX_TASK_MINUTES))

    def part(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg((F.sum("_minutes") / 60).cast("double").alias("blast_freeze_hours_user"))

    return union_distinct(part(h.filter(_code(["BL"], PICK_MASTER))), part(h.filter(_code(["SP"]))))


def ewm_handling_hours(total: DataFrame, case_pick: DataFrame, blast: DataFrame) -> DataFrame:
    """Total less case pick less blast freeze; a user with two blast rows has total and case pick counted twice."""
    out = total.join(case_pick, KEY, "left").join(blast, KEY, "left")
    return out.groupBy(*KEY).agg((F.sum("total_hours_emp") - F.sum(F.coalesce("case_pick_hours_user", F.lit(0.0)))
                                  - F.sum(F.coalesce("blast_freeze_hours_user", F.lit(0.0)))).alias("handling_hours_user"))


def ewm_hour_shares(total: DataFrame, case_pick: DataFrame, blast: DataFrame, handling: DataFrame) -> DataFrame:
    """Activity hours side by side (NULL-padded union summed per key) and their percentages of the total.

    Only users with a total appear; activity before a plant went live has none.
    """
    parts = [total.select(*KEY, "total_hours_emp"), case_pick.select(*KEY, "case_pick_hours_user"),
             blast.select(*KEY, "blast_freeze_hours_user"), handling.select(*KEY, "handling_hours_user")]
    aligned = parts[0]
    for p in parts[1:]:
        aligned = aligned.unionByName(p, allowMissingColumns=True)
    measures = ["case_pick_hours_user", "blast_freeze_hours_user", "handling_hours_user", "total_hours_emp"]
    summed = aligned.distinct().groupBy(*KEY).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])
    costed = summed.join(total.select(*KEY).distinct(), KEY, "left_semi")
    return costed.select("*",
                         guarded_pct("case_pick_hours_user", "total_hours_emp").alias("case_pick_user_hours_pct"),
                         guarded_pct("blast_freeze_hours_user", "total_hours_emp").alias("blast_freeze_user_hours_pct"),
                         guarded_pct("handling_hours_user", "total_hours_emp").alias("handling_user_hours_pct"))


def ewm_monthly_wages(t: EwmTables, wages: DataFrame) -> DataFrame:
    """Wages per plant, login and month, only where the login had a task at the paying plant that month."""
    users = t.users.select("userid", F.col("login_user_name").alias("user"), "empployee_number")
    worked = t.header.select("warehouse_sysid", "userid", F.month("task_lock_timestamp").alias("month"),
                             F.year("task_lock_timestamp").alias("year")).distinct()
    whse = t.accounts.select(F.col("account_sysid").alias("warehouse_sysid"), F.col("account_number").alias("plant_id"))
    w = wages.select("employee_id", "process_level", F.month("person_end_date").alias("month"),
                     F.year("person_end_date").alias("year"), "dst_account", "dst_sub_acct", "wage_amount")
    rows = (w.join(users, F.col("empployee_number") == F.col("employee_id"), "inner")
            .join(worked, ["userid", "month", "year"], "inner").join(whse, "warehouse_sysid", "inner")
            .filter(F.col("plant_id") == F.col("process_level")))
    return rows.groupBy("plant_id", "employee_id", "user", F.col("userid").alias("user_id"), "month", "year",
                        F.col("dst_account").alias("account"), F.col("dst_sub_acct").alias("subaccount")).agg(
        F.sum("wage_amount").cast("decimal(28,2)").alias("employee_monthly_wage_amount"))


def ewm_wage_allocation(shares: DataFrame, monthly_wages: DataFrame) -> DataFrame:
    out = shares.filter(is_human("user")).join(
        monthly_wages.select(*KEY, "account", "subaccount", F.col("employee_monthly_wage_amount").alias("_amount")),
        KEY, "left")

    def split(pct: str):
        return (F.col(pct) * F.col("_amount") / 100).cast("double")

    return out.select(*KEY, "account", "subaccount", "case_pick_hours_user", "blast_freeze_hours_user",
                      "handling_hours_user", "total_hours_emp", split("case_pick_user_hours_pct").alias("case_pick_wage_user"),
                      split("blast_freeze_user_hours_pct").alias("blast_freeze_wage_user"),
                      split("handling_user_hours_pct").alias("handling_wage_user"),
                      F.coalesce("_amount", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
                      .alias("employee_monthly_wage_amount"))


@dataclass
class EwmCosting:
    intervals: DataFrame
    total: DataFrame
    double_stack: DataFrame
    case_pick: DataFrame
    blast: DataFrame
    handling: DataFrame
    shares: DataFrame
    wages: DataFrame


def ewm_costing(t: EwmTables, wages: DataFrame, year: int, month: int, include_bk: bool = False,
                stored: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> EwmCosting:
    """All stages of a month. With ``stored(rows, name)`` each is kept as a table that the next ones read."""
    intervals = stored(ewm_task_intervals(t, year, month), "intervals")
    total = stored(ewm_total_hours(t, year, month, intervals), "total")
    double_stack = stored(ewm_double_stack_tasks(t, year, month), "double_stack")
    case_pick = stored(ewm_case_pick_hours(t, year, month, include_bk, double_stack), "case_pick")
    blast = stored(ewm_blast_freeze_hours(t, year, month), "blast")
    handling = stored(ewm_handling_hours(total, case_pick, blast), "handling")
    shares = stored(ewm_hour_shares(total, case_pick, blast, handling), "shares")
    return EwmCosting(intervals, total, double_stack, case_pick, blast, handling, shares,
                      stored(ewm_wage_allocation(shares, ewm_monthly_wages(t, wages)), "wages"))
