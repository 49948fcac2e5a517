"""Column functions: the minute rule, packed dates, clock conversion, and a hand-worked month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from palletwise.functions.timecalc import (convert_clock, decode_packed_date, decode_packed_timestamp,
                                           interval_minutes)
from palletwise.plans import customer, employee


def _minutes(spark, pairs, zone="UTC"):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(pairs, "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        return [r[0] for r in df.select(interval_minutes("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_minutes_count_boundaries(spark):
    got = _minutes(spark, [("2024-01-01 10:00:59", "2024-01-01 10:01:00"), ("2024-01-01 10:00:00", "2024-01-01 10:00:59"),
                           ("2024-01-31 23:30:00", "2024-02-01 00:10:00"), ("2024-01-01 10:05:00", "2024-01-01 10:04:00"),
                           ("2024-01-01 10:00:00", None)])
    assert got == [1, 0, 40, -1, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Los_Angeles"])
def test_minutes_ignore_daylight_saving(spark, zone):
    assert _minutes(spark, [("2024-03-10 01:30:00", "2024-03-10 02:30:00"),
                            ("2024-11-03 00:30:00", "2024-11-03 02:30:00")], zone) == [60, 120]


def test_packed_dates(spark):
    rows = [(20, 50102), (20, 241230), (20, 220230), (20, 0), (None, 241230), (20, None), (20, 1241230)]
    df = spark.createDataFrame(rows, "c int, d int")
    got = [r[0] for r in df.select(decode_packed_date("c", "d")).collect()]
    assert got == [dt.date(2005, 1, 2), dt.date(2024, 12, 30), None, None, None, None, None]


def test_packed_timestamps(spark):
    rows = [(241230, 101010), (241230, 0), (241230, 240000), (241230, 235960), (241230, 236000), (241232, 101010),
            (50102, 10260), (None, 101010)]
    df = spark.createDataFrame(rows, "d int, t int")
    got = [r[0] for r in df.select(decode_packed_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2024, 12, 30, 10, 10, 10), dt.datetime(2024, 12, 30, 0, 0, 0), None, None, None, None,
                   None, None]


def test_clock_conversion_follows_both_zones(spark):
    df = spark.range(1)
    got = df.select(convert_clock(dt.datetime(2024, 12, 31, 22, 15)), convert_clock(dt.datetime(2024, 3, 10, 1, 30))).first()
    assert got[0] == dt.datetime(2025, 1, 1, 1, 15) and got[1] == dt.datetime(2024, 3, 10, 5, 30)


# A month worked by hand (made-up tasks): plant 130, locations A and B ordinary, F a blast freezer;
# customer 2 picks double-stacked and task 7 carries two full pallets; ANA earns 1000.00.
TASKS = [
    (1, "ANA", 1, "BP", "08:00", "10:00", "A", "A"), (2, "ANA", 0, "BR", "08:30", "08:45", "A", "A"),
    (3, "ANA", 2, "PW", "10:00", "11:00", "A", "B"), (4, "ANA", 2, "SP", "11:00", "11:30", "A", "A"),
    (5, "ANA", 1, "PW", "12:00", "12:45", "A", "F"), (6, "ANA", 1, "RO", "13:00", "14:00", "A", "A"),
    (7, "ANA", 2, "BP", "14:00", "15:00", "A", "A"), (8, "AUTOLOC", 1, "BP", "08:00", "09:00", "A", "A"),
]


@pytest.fixture(scope="module")
def worked(spark):
    day = "2024-03-05 "
    tasks = spark.createDataFrame(
        [(130, c, 900 + t, t, code, u.ljust(10), f"LIC{t}", 240305, 0, day + s, 240305, 0, day + e, f, to, 10, "S",
          day + "20:00") for t, u, c, code, s, e, f, to in TASKS],
        "plant_id long, customer_id long, ticket_id long, task_id long, qualifier_type string, user string, license string, "
        "lock_date int, lock_time int, lock_datetime string, quantity_date int, quantity_time int, quantity_datetime string, "
        "from_location string, to_location string, actual_quantity long, sourcedbms string, cdw_ins_dt string")
    for c in ["lock_datetime", "quantity_datetime", "cdw_ins_dt"]:
        tasks = tasks.withColumn(c, F.col(c).cast("timestamp_ntz"))
    details = spark.createDataFrame(
        [(130, 2, "ANA", 7, 1.0, n, f"IN{n}", 70 + n, "P1", "BP", 40, 240305, day + "14:00", day + "15:00") for n in (1, 2)],
        "plant_id long, customer_id long, user_id string, task_id long, cube double, sequence_number int, inbound_license string, "
        "rrn long, product_id string, qualifier_id string, quantity long, lock_date int, lock_datetime string, quantity_datetime string")
    for c in ["lock_datetime", "quantity_datetime"]:
        details = details.withColumn(c, F.col(c).cast("timestamp_ntz"))
    products = spark.createDataFrame([(2, "P1", 40, "pallet")], "customer_id long, product_id string, pallet_factor long, description string")
    profiles = spark.createDataFrame([(1, "One", None), (2, "Two", " RF051D ")], "customer_id long, customer_name string, guideline string")
    locations = spark.createDataFrame([(130, "A", "RK", "Z"), (130, "B", "FL", "Z"), (130, "F", "BL", "Z")],
                                      "plant_id long, location string, qualifier string, zone string")
    users = spark.createDataFrame([(130, "ANA", 11, 501, "H")], "plant_id long, user string, user_id long, employee_number long, user_type string")
    wages = spark.createDataFrame([(501, 130, dt.date(2024, 3, 15), 7110, 10, 1000, "REG")],
                                  "employee_id long, process_level long, person_end_date date, dst_account long, dst_sub_acct long, wage_amount int, pay_code string")
    wages = wages.withColumn("wage_amount", F.col("wage_amount").cast("decimal(18,2)"))
    return tasks, details, products, profiles, locations, users, wages


def test_worked_month_employee(worked):
    tasks, details, products, profiles, locations, users, wages = worked
    hours = employee.employee_hours(tasks, details, products, profiles, locations, 2024, 3)
    shares = hours.shares.first()
    assert shares["total_hours_emp"] == pytest.approx(5.0)
    assert (shares["case_pick_hours_user"], shares["blast_freeze_hours_user"], shares["handling_hours_user"]) == \
        pytest.approx((1.75, 1.25, 2.0))
    assert [r[0] for r in hours.double_stack.select("task_id").collect()] == [7]
    split = employee.employee_wage_allocation(hours.shares, employee.monthly_wages_by_user(wages, users)).first()
    assert (split["case_pick_wage_user"], split["blast_freeze_wage_user"], split["handling_wage_user"]) == \
        pytest.approx((350.0, 250.0, 400.0))


def test_worked_month_customer(worked):
    tasks, details, products, profiles, locations, users, wages = worked
    hours = customer.customer_hours(tasks, details, products, profiles, locations, 2024, 3)
    total = {r["customer_id"]: r["total_hours_cust"] for r in hours.total.collect()}
    assert total == pytest.approx({1: 2.5, 2: 3.5})
    pick = {r["customer_id"]: r["case_pick_hours_cust"] for r in hours.case_pick.collect()}
    assert pick == pytest.approx({1: 1.75})
    emp = employee.employee_hours(tasks, details, products, profiles, locations, 2024, 3)
    emp_wages = employee.employee_wage_allocation(emp.shares, employee.monthly_wages_by_user(wages, users))
    split = {r["customer_id"]: (r["case_pick_cust_user_wage"], r["handling_cust_user_wage"])
             for r in customer.customer_wage_allocation(hours, emp_wages).collect()}
    assert split[1][0] == pytest.approx(350.0) and split[2][0] is None
    assert split[1][1] == pytest.approx(400 * 45 / 255) and split[2][1] == pytest.approx(400 * 210 / 255)


def test_two_wage_accounts_multiply_unless_matched(worked, spark):
    tasks, details, products, profiles, locations, users, wages = worked
    second = wages.withColumn("dst_account", F.lit(7120).cast("long")).withColumn("dst_sub_acct", F.lit(20).cast("long"))
    both = wages.unionByName(second)
    emp = employee.employee_hours(tasks, details, products, profiles, locations, 2024, 3)
    emp_wages = employee.employee_wage_allocation(emp.shares, employee.monthly_wages_by_user(both, users))
    hours = customer.customer_hours(tasks, details, products, profiles, locations, 2024, 3)
    crossed = customer.customer_wage_allocation(hours, emp_wages).filter("customer_id = 1")
    matched = customer.customer_wage_allocation(hours, emp_wages, match_accounts=True).filter("customer_id = 1")
    assert crossed.count() == 4 and matched.count() == 2
    assert sum(r["case_pick_cust_user_wage"] for r in matched.collect()) == pytest.approx(700.0)
