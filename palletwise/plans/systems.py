"""Labour cost over both warehouse systems: every hour once, in the system its plant worked in at the time.

A plant's tasks count in the first system up to and including its go-live day, and in the second one
afterwards, so a month in which a plant moves is split. A person's monthly wage is then spread over all
hours of that month, whichever system they come from.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletwise.functions.predicates import guarded_pct, is_human, trimmed
from palletwise.functions.timecalc import in_period
from palletwise.plans.employee import employee_hours, employee_shares
from palletwise.plans.ewm import EwmTables, ewm_blast_freeze_hours, ewm_case_pick_hours, ewm_total_hours
from palletwise.plans.tasks import valid_tasks
from palletwise.sources.tables import Warehouse

FIRST, SECOND = "wms", "ewm"
PERSON = ["plant_id", "employee_id"]


def before_golive(tasks: DataFrame, golive: DataFrame) -> DataFrame:
    """First-system tasks that start no later than their plant's go-live day; plants without one keep all."""
    dates = golive.groupBy("plant_id").agg(F.min("ewm_go_live_date").alias("_live"))
    moved = tasks.join(dates, "plant_id", "left")
    return moved.filter(F.col("_live").isNull() | (F.to_date("lock_datetime") <= F.col("_live"))).select(*tasks.columns)


def after_golive(t: EwmTables) -> EwmTables:
    """Second-system tables whose tasks all start after their plant's go-live day."""
    plants = t.accounts.select(F.col("account_sysid").alias("warehouse_sysid"), F.col("account_number").alias("plant_id"))
    dates = plants.join(t.golive, "plant_id").groupBy("warehouse_sysid").agg(F.min("ewm_go_live_date").alias("_live"))
    header = t.header.join(dates, "warehouse_sysid").filter(F.to_date("task_lock_timestamp") > F.col("_live"))
    return replace(t, header=header.select(*t.header.columns))


def hours_by_activity(wh: Warehouse, t: EwmTables, year: int, month: int) -> DataFrame:
    """``plant_id, user, system, activity, hours`` of one month; the activities of a person add up to their total."""
    first = employee_hours(before_golive(wh.tasks, t.golive), wh.details, wh.products, wh.profiles, wh.locations, year, month).shares
    moved = after_golive(t)
    blast = ewm_blast_freeze_hours(moved, year, month)  # a row each for blast freezing and special processing
    keys = ["plant_id", "user", "year", "month"]
    blast = blast.groupBy(*keys).agg(F.sum("blast_freeze_hours_user").alias("blast_freeze_hours_user"))
    second = employee_shares(ewm_total_hours(moved, year, month), ewm_case_pick_hours(moved, year, month), blast)
    both = first.withColumn("system", F.lit(FIRST)).unionByName(second.withColumn("system", F.lit(SECOND)))
    activity = F.explode(F.create_map(*[part for name in ("case_pick", "blast_freeze", "handling")
                                        for part in (F.lit(name), F.col(f"{name}_hours_user"))])).alias("activity", "hours")
    return both.select("plant_id", trimmed("user").alias("user"), "system", activity)


def labour_cost_all_systems(wh: Warehouse, t: EwmTables, year: int, month: int) -> DataFrame:
    """Hours and wages of one month per plant, system and activity.

    A person is an employee at a plant, with the logins of both systems. Wages of people without hours make up rows
    of the activity ``unassigned`` without a system, so the wages of a plant add up to what it paid. Hours of logins without an
    employee cost nothing.
    """
    second = t.accounts.select(F.col("account_number").alias("plant_id"), F.col("account_sysid").alias("warehouse_sysid")).join(
        t.header.select("warehouse_sysid", "userid").distinct(), "warehouse_sysid").join(t.users, "userid")
    logins = (wh.rf_users.select("plant_id", trimmed("user").alias("user"), F.col("employee_number").alias("employee_id"))
              .unionByName(second.select("plant_id", trimmed("login_user_name").alias("user"), F.col("empployee_number").alias("employee_id")))
              .filter(is_human("user")).groupBy("plant_id", "user").agg(F.min("employee_id").alias("employee_id")))
    hours = (hours_by_activity(wh, t, year, month).join(logins, ["plant_id", "user"], "left")
             .groupBy(*PERSON, "system", "activity").agg(F.sum("hours").alias("hours")))
    total = F.sum("hours").over(Window.partitionBy(*PERSON))  # six rows a person at most, but for logins without an employee
    known = hours.filter(F.col("employee_id").isNotNull()).withColumn("_total", total)
    unknown = hours.filter(F.col("employee_id").isNull()).withColumn("_total", F.lit(0.0))
    wages = (wh.wages.filter(in_period(F.col("person_end_date").cast("timestamp_ntz"), year, month))
             .groupBy(F.col("process_level").alias("plant_id"), "employee_id").agg(F.sum("wage_amount").cast("double").alias("_paid")))
    wage = F.when(F.col("_total") > 0, F.col("hours") / F.col("_total") * F.coalesce("_paid", F.lit(0.0))).otherwise(F.lit(0.0))
    costed = known.unionByName(unknown).join(wages, PERSON, "left").withColumn("wage", wage)
    working = known.filter(F.col("_total") > 0).select(*PERSON).distinct()
    idle = wages.join(working, PERSON, "left_anti").select(
        "plant_id", F.lit(None).cast("string").alias("system"), F.lit("unassigned").alias("activity"), F.lit(0.0).alias("hours"),
        F.coalesce("_paid", F.lit(0.0)).alias("wage"))
    out = costed.select("plant_id", "system", "activity", "hours", "wage").unionByName(idle)
    return (out.groupBy("plant_id", "system", "activity").agg(F.sum("hours").alias("hours"), F.sum("wage").alias("wage"))
            .select("plant_id", F.lit(month).alias("month"), F.lit(year).alias("year"), "system", "activity", "hours", "wage"))


def customer_wages_after_golive(tasks: DataFrame, details: DataFrame, rf_users: DataFrame, wages: DataFrame, golive: DataFrame,
                                year: int, month: int) -> DataFrame:
    """Hours and wages of one month per customer at plants that have moved to the second system.

    A task's customers are those of its row and of its lines; they share its minutes equally. A person's wages at a
    plant are spread over these customers by hours. Copies of a task count once.
    """
    task, person = ["plant_id", "task_id"], ["plant_id", "user"]
    dates = golive.groupBy("plant_id").agg(F.min("ewm_go_live_date").alias("_live"))
    done = (valid_tasks(tasks, year, month).dropDuplicates(task).join(dates, "plant_id")
            .filter(F.to_date("lock_datetime") > F.col("_live")).select(*task, "customer_id", "user", "task_minutes"))
    lines = details.select(*task, "customer_id").join(done.select(*task), task, "left_semi")
    served = done.select(*task, "customer_id").unionByName(lines).filter("customer_id <> 0").distinct()
    sharing = served.groupBy(*task).agg(F.count(F.lit(1)).alias("_customers"))
    hours = (done.drop("customer_id").join(sharing, task).join(served, task).groupBy(*person, "customer_id")
             .agg((F.sum(F.col("task_minutes") / F.col("_customers")) / 60).alias("hours")))
    total = hours.groupBy(*person).agg(F.sum("hours").alias("_total"))
    employees = rf_users.select("plant_id", trimmed("user").alias("user"), F.col("employee_number").alias("employee_id")).distinct()
    paid = (wages.filter(in_period(F.col("person_end_date").cast("timestamp_ntz"), year, month))
            .groupBy(F.col("process_level").alias("plant_id"), "employee_id").agg(F.sum("wage_amount").alias("_paid"))
            .join(employees, ["plant_id", "employee_id"]).groupBy(*person).agg(F.sum("_paid").cast("double").alias("_paid")))
    share = F.when(F.col("_total") > 0, F.coalesce("_paid", F.lit(0.0)) * F.col("hours") / F.col("_total")).otherwise(F.lit(0.0))
    return hours.join(total, person).join(paid, person, "left").select(
        "plant_id", "customer_id", "user", F.lit(month).alias("month"), F.lit(year).alias("year"), "hours", share.alias("wage"))


def old_system_use(tasks: DataFrame, golive: DataFrame) -> DataFrame:
    """Per plant and month since its go-live: the tasks and minutes that people still record in the first system after the move.

    ``share_pct`` is their part of all minutes that the plant recorded there in the month; a plant that has fully moved has no row.
    """
    moved = valid_tasks(tasks).join(golive.groupBy("plant_id").agg(F.min("ewm_go_live_date").alias("go_live")), "plant_id")
    after = F.to_date("lock_datetime") > F.col("go_live")
    out = moved.groupBy("plant_id", "go_live", "year", "month").agg(
        F.count(F.when(after, 1)).alias("tasks"), F.coalesce(F.sum(F.when(after, F.col("task_minutes"))), F.lit(0)).alias("minutes"),
        F.sum("task_minutes").alias("_all"))
    return out.filter("tasks > 0").select("plant_id", "go_live", "year", "month", "tasks", "minutes", guarded_pct("minutes", "_all").alias("share_pct"))
