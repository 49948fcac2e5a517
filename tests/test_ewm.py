"""Second-system costing on small made-up tables: families, detail fallbacks, go-live and breaks."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from palletwise.plans.ewm import EwmTables, ewm_costing
from palletwise.plans.systems import labour_cost_all_systems, old_system_use
from palletwise.sources.sinks import stages_in
from palletwise.sources.tables import Warehouse

D = "2024-01-10 "


def _ts(df, *cols):
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up warehouse 1 (plant 130, live since 2024-01-01) and warehouse 2 (plant 145, no go-live date).
    header = _ts(spark.createDataFrame([
        (1, 101, 1, 7, 11, D + "08:00:00", D + "10:00:00"),   # BP pick, times from two equal pick lines
        (2, 102, 1, 7, 12, D + "08:30:00", D + "08:45:00"),   # BR break inside the pick
        (3, 103, 1, 7, 13, D + "11:00:00", D + "11:30:00"),   # BL with two misc lines
        (4, 104, 1, 7, 14, D + "12:00:00", D + "12:20:00"),   # PW with put-away detail
        (5, 105, 2, 7, 11, D + "08:00:00", D + "09:00:00"),   # plant without go-live: dropped
        (6, 106, 1, 8, 11, D + "08:00:00", D + "09:00:00"),   # system login: dropped
    ], "task_number_sysid long, task_number long, warehouse_sysid long, userid long, task_type_sysid long, "
       "task_lock_timestamp string, task_completion_timestamp string"), "task_lock_timestamp", "task_completion_timestamp")
    header = header.withColumn("task_status_sysid", F.lit(None).cast("long")).withColumn("to_location_sysid", F.lit(None).cast("long"))
    pick = _ts(spark.createDataFrame([
        (901, 1, 1, 501, 40, D + "08:05:00", D + "09:55:00"), (902, 1, 1, 502, 40, D + "08:05:00", D + "09:55:00"),
    ], "pick_task_detail_sysid long, task_number_sysid long, warehouse_sysid long, inventary_pallet_detail_sysid long, "
       "picked_quantity long, pick_scanned_timestamp string, pick_completion_timestamp string"),
        "pick_scanned_timestamp", "pick_completion_timestamp")
    putaway = _ts(spark.createDataFrame([(4, 1, 2001, D + "12:00:00", None)],
                                        "task_number_sysid long, warehouse_sysid long, customer_sysid long, scanned_ts string, "
                                        "task_completion_timestamp string"), "scanned_ts", "task_completion_timestamp")
    rp = spark.createDataFrame([], "task_number_sysid long, warehouse_sysid long, pick_task_detail_sysid long")
    misc = spark.createDataFrame([(3, 1, 2001), (3, 1, 2001)], "task_number_sysid long, warehouse_sysid long, customer_sysid long")
    pallets = spark.createDataFrame([(501, 1, 2001), (502, 1, 2001)],
                                    "inventory_pallet_detail_sysid long, warehouse_sysid long, customer_sysid long")
    accounts = spark.createDataFrame([(1, 130), (2, 145), (2001, 7001)], "account_sysid long, account_number long")
    users = spark.createDataFrame([(7, "ANA ", 501), (8, "AUTOLOC", None)],
                                  "userid long, login_user_name string, empployee_number long")
    codes = spark.createDataFrame([(11, "BP", 198), (12, "BR", 198), (13, "BL", 198), (14, "PW", 198)],
                                  "detail_code_sysid long, detail_code string, master_code_sysid long")
    products = spark.createDataFrame([(1, 1, 40), (2, 1, 40), (3, 1, 12)], "product_sysid long, warehouse_sysid long, pallet_factor long")
    golive = spark.createDataFrame([(130, dt.date(2024, 1, 1))], "plant_id long, ewm_go_live_date date")
    wages = spark.createDataFrame([(501, 130, dt.date(2024, 1, 20), 7110, 10, 700, "REG")],
                                  "employee_id long, process_level long, person_end_date date, dst_account long, "
                                  "dst_sub_acct long, wage_amount int, pay_code string")
    wages = wages.withColumn("wage_amount", F.col("wage_amount").cast("decimal(18,2)"))
    return EwmTables(header, pick, putaway, rp, misc, pallets, accounts, users, codes, products, golive), wages


def test_intervals_by_family(tables):
    t, wages = tables
    run = ewm_costing(t, wages, 2024, 1)
    rows = {r["task_number"]: r for r in run.intervals.collect()}
    assert set(rows) == {101, 103, 104}
    assert rows[101]["lock_datetime"] == dt.datetime(2024, 1, 10, 8, 5) and rows[101]["total_hours_emp"] == pytest.approx(220 / 60)
    assert rows[103]["total_hours_emp"] == pytest.approx(1.0)
    assert rows[104]["scanned_datetime"] == dt.datetime(2024, 1, 10, 12, 20) and rows[104]["user"] == "ANA "


def test_month_costing(tables, tmp_path):
    t, wages = tables
    run = ewm_costing(t, wages, 2024, 1, stored=stages_in(str(tmp_path)))
    total = run.total.first()
    # 220 pick + 60 blast + 20 put-away minutes, less the 15-minute break inside the pick.
    assert total["total_hours_emp"] == pytest.approx((220 + 60 + 20 - 15) / 60)
    # The pick's lines match two products of the warehouse on pallet factor, so it is a double stack
    # (products are counted, not pallets) and leaves case picking; its break goes with it.
    assert [tuple(r) for r in run.double_stack.select("task_number").collect()] == [(101,)]
    assert run.case_pick.count() == 0
    assert run.blast.first()["blast_freeze_hours_user"] == pytest.approx(1.0)
    assert run.handling.first()["handling_hours_user"] == pytest.approx((220 + 60 + 20 - 15) / 60 - 1.0)
    share = run.shares.first()
    assert share["case_pick_user_hours_pct"] + share["blast_freeze_user_hours_pct"] + share["handling_user_hours_pct"] == pytest.approx(100)
    wage = run.wages.first()
    assert wage["account"] == 7110
    assert wage["case_pick_wage_user"] + wage["blast_freeze_wage_user"] + wage["handling_wage_user"] == pytest.approx(700)


def test_single_product_match_is_case_pick(tables, spark):
    t, wages = tables
    one_product = t.products.filter("product_sysid <> 2")
    run = ewm_costing(EwmTables(**{**vars(t), "products": one_product}), wages, 2024, 1)
    assert run.double_stack.count() == 0
    assert run.case_pick.first()["case_pick_hours_user"] == pytest.approx((220 - 15) / 60)


def test_double_stack_rule_keeps_system_logins(tables):
    t, wages = tables
    # Made-up: task 106 of the system login becomes a two-line pick like task 101.
    extra = t.pick_detail.filter("task_number_sysid = 1").withColumn("task_number_sysid", F.lit(6).cast("long"))
    run = ewm_costing(EwmTables(**{**vars(t), "pick_detail": t.pick_detail.unionByName(extra)}), wages, 2024, 1)
    assert sorted(r[0] for r in run.double_stack.select("task_number").collect()) == [101, 106]


def test_a_replenishment_counts_each_of_its_pick_lines(tables):
    """Made-up: task 107 has two pick lines of 10 and 20 minutes, task 108 none, so its header's 30 minutes count."""
    t, wages = tables
    spark = wages.sparkSession
    header = _ts(spark.createDataFrame([(n, 100 + n, 1, 7, 15, D + f"{h}:00:00", D + f"{h}:30:00", None, None) for n, h in ((7, 14), (8, 15))],
                                       t.header.schema.simpleString()[7:-1].replace("timestamp_ntz", "string").replace(":", " ")),
                 "task_lock_timestamp", "task_completion_timestamp")
    picks = _ts(spark.createDataFrame([(907, 7, 1, 503, 5, D + "14:00:00", D + "14:10:00"), (908, 7, 1, 504, 5, D + "14:10:00", D + "14:30:00")],
                                      t.pick_detail.schema.simpleString()[7:-1].replace("timestamp_ntz", "string").replace(":", " ")),
                "pick_scanned_timestamp", "pick_completion_timestamp")
    more = {"header": t.header.unionByName(header), "pick_detail": t.pick_detail.unionByName(picks),
            "rp_detail": spark.createDataFrame([(7, 1, None), (8, 1, None)], t.rp_detail.schema),
            "detail_codes": t.detail_codes.unionByName(spark.createDataFrame([(15, "RP", 198)], t.detail_codes.schema))}
    run = ewm_costing(EwmTables(**{**vars(t), **more}), wages, 2024, 1)
    minutes = sorted((r.task_number, round(r.total_hours_emp * 60)) for r in run.intervals.filter("detail_code = 'RP'").collect())
    assert minutes == [(107, 10), (107, 20), (108, 30)]
    assert run.case_pick.first()["case_pick_hours_user"] == pytest.approx(1.0)


def test_each_hour_is_costed_in_one_system(tables, spark):
    """Made-up: plant 130 moves on 1 January; its first-system task of that day counts, the one of the 10th does not."""
    t, wages = tables
    real = Warehouse(spark, data_dir("sf0.001"))
    task = lambda plant, user, code, day, hours: dict(
        plant_id=plant, customer_id=5, task_id=day, qualifier_type=code, user=user, lock_datetime=dt.datetime(2024, 1, day, 8),
        quantity_datetime=dt.datetime(2024, 1, day, 8 + hours))
    rows = [task(130, "ANA", "PL", 1, 1), task(130, "ANA", "PL", 10, 5), task(145, "BEN", "PL", 10, 2)]
    made = lambda records, schema: spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in records], schema)
    first = SimpleNamespace(
        tasks=made(rows, real.tasks.schema), details=real.details.limit(0), products=real.products, profiles=real.profiles, locations=real.locations,
        rf_users=made([dict(plant_id=130, user="ANA  ", employee_number=501), dict(plant_id=145, user="BEN", employee_number=502)], real.rf_users.schema),
        wages=wages.unionByName(wages.selectExpr("employee_id + 1 employee_id", "145L process_level", "person_end_date", "dst_account", "dst_sub_acct",
                                                 "wage_amount", "pay_code")
                                ).unionByName(wages.withColumn("employee_id", F.lit(999).cast("long"))))
    got = {(r.plant_id, r.system, r.activity): (r.hours, r.wage) for r in labour_cost_all_systems(first, t, 2024, 1).collect()}
    assert got[130, "wms", "case_pick"] == pytest.approx((1, 700 / 5.75))
    assert got[130, "ewm", "blast_freeze"] == pytest.approx((1, 700 / 5.75)) and got[130, "ewm", "handling"] == pytest.approx((3.75, 700 * 3.75 / 5.75))
    assert got[145, "wms", "case_pick"] == pytest.approx((2, 700)) and got[130, None, "unassigned"] == pytest.approx((0, 700))
    assert sum(hours for hours, _ in got.values()) == pytest.approx(1 + 4.75 + 2) and sum(wage for _, wage in got.values()) == pytest.approx(2100)


def test_old_system_use_counts_tasks_after_the_move(spark):
    """Made-up: plant 130 moved on 1 January and still records one of two tasks in the first system; plant 145 has no date."""
    real = Warehouse(spark, data_dir("sf0.001")).tasks.schema
    rows = [dict(plant_id=plant, task_id=day, user="ANA", lock_datetime=dt.datetime(2024, 1, day, 8), quantity_datetime=dt.datetime(2024, 1, day, 8 + hours))
            for plant, day, hours in ((130, 1, 1), (130, 10, 3), (145, 10, 2))]
    tasks = spark.createDataFrame([tuple(r.get(f) for f in real.names) for r in rows], real)
    golive = spark.createDataFrame([(130, dt.date(2024, 1, 1))], "plant_id long, ewm_go_live_date date")
    assert [tuple(r) for r in old_system_use(tasks, golive).collect()] == [(130, dt.date(2024, 1, 1), 2024, 1, 1, 180, 75.0)]
