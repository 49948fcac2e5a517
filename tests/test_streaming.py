"""Hours that a stream keeps current equal the batch jobs, whatever order task rows arrive in."""

from collections import Counter

import pytest

from compare import data_dir
from palletwise.plans.customer import CUST_OUT, customer_hours
from palletwise.plans.employee import OUT_KEY, employee_total_hours
from palletwise.sources.tables import TASKS, Warehouse
from palletwise.streaming.hours import MonthlyCustomerHours, MonthlyHours, monthly_hours_stream, read_hours


def _land(tasks, part, folder):
    tasks.filter(f"pmod(xxhash64(task_id, user, quantity_datetime), 3) = {part}").coalesce(1).write.mode("append").parquet(folder)


def _rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect())


@pytest.mark.parametrize("customers", [False, True])
def test_shuffled_arrivals_equal_the_batch_job(spark, tmp_path, customers):
    """Rows of all months arrive mixed, so most are late; the stream stops and restarts in between."""
    wh = Warehouse(spark, data_dir("sf0.001"))
    tasks = wh.tasks.filter("month(lock_datetime) in (1, 2)")
    kind = MonthlyCustomerHours(wh) if customers else MonthlyHours()
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/hours"
    for part in (2, 0, 1):
        _land(tasks, part, landing)
        monthly_hours_stream(spark, kind, landing, wh.tasks.schema, root).awaitTermination()
    if customers:
        batch = customer_hours(tasks, wh.details, wh.products, wh.profiles, wh.locations).all_hours
        batch = batch.select(*CUST_OUT, "total_hours_cust", "case_pick_hours_cust", "handling_hours_cust")
    else:
        batch = employee_total_hours(tasks).select(*OUT_KEY, "total_hours_emp")
    got = _rounded(read_hours(spark, kind, root))
    assert got and got == _rounded(batch)
