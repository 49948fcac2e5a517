"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from compare import data_dir, diff, duck
from palletwise.plans import customer, employee, labour, loads, repairs, reports, runs, tasks
from palletwise.plans.oracles import statements

JOBS = {
    "valid_tasks_month": tasks.valid_tasks_month_from_tables,
    "task_durations": tasks.task_durations_from_tables,
    "invalid_task_intervals": tasks.invalid_task_intervals_from_tables,
    "break_deductions": tasks.break_deductions_from_tables,
    "task_location_pairs": tasks.task_location_pairs_from_tables,
    "tasks_without_known_location": tasks.tasks_without_known_location_from_tables,
    "employee_total_hours": employee.employee_total_hours_from_tables,
    "double_stack_tasks_employee": employee.double_stack_tasks_employee_from_tables,
    "full_pallet_lines": employee.full_pallet_lines_from_tables,
    "employee_case_pick_hours": employee.employee_case_pick_hours_from_tables,
    "employee_blast_freeze_hours": employee.employee_blast_freeze_hours_from_tables,
    "employee_handling_hours": employee.employee_handling_hours_from_tables,
    "employee_hour_shares": employee.employee_hour_shares_from_tables,
    "plant_activity_hours": employee.plant_activity_hours_from_tables,
    "monthly_wages_by_user": employee.monthly_wages_by_user_from_tables,
    "employee_wage_allocation": employee.employee_wage_allocation_from_tables,
    "unallocated_wages": employee.unallocated_wages_from_tables,
    "double_stack_tasks_customer": customer.double_stack_tasks_customer_from_tables,
    "customer_total_hours": customer.customer_total_hours_from_tables,
    "customer_case_pick_hours": customer.customer_case_pick_hours_from_tables,
    "customer_handling_hours": customer.customer_handling_hours_from_tables,
    "customer_wage_allocation": customer.customer_wage_allocation_from_tables,
    "customer_labour_cost": customer.customer_labour_cost_from_tables,
    "late_task_arrivals": tasks.late_task_arrivals_from_tables,
    "wms_costing_all_months": employee.wms_costing_all_months,
    "customer_costing_all_months": customer.customer_costing_all_months,
    "wages_without_hours": employee.wages_without_hours_from_tables,
    "wms_employee_costing_month": runs.wms_employee_costing_month,
    "wms_customer_costing_month": runs.wms_customer_costing_month,
    "ledger_long": reports.ledger_long_from_tables,
    "expense_by_month": reports.expense_by_month_from_tables,
    "ledger_unpaired_months": reports.ledger_unpaired_months_from_tables,
    "stage_order_extract": loads.stage_order_extract_from_tables,
    "stage_location_extract": loads.stage_location_extract_from_tables,
    "rejected_order_extract_rows": loads.rejected_order_extract_rows_from_tables,
    "packed_date_decode_failures": loads.packed_date_decode_failures_from_tables,
    "load_order_history": loads.load_order_history,
    "order_history_load_counts": loads.order_history_load_counts_from_tables,
    "load_location_file": loads.load_location_file,
    "load_location_history": loads.load_location_history,
    "apply_newer_location_changes": loads.apply_newer_location_changes_from_tables,
    "insert_new_locations": loads.insert_new_locations_from_tables,
    "current_pallet_location": loads.current_pallet_location_from_tables,
    "products_picked_together": reports.products_picked_together_from_tables,
    "employee_performance": labour.employee_performance_from_tables,
    "order_ticket_labour": labour.order_ticket_labour_from_tables,
    "order_line_versions": loads.order_line_versions_from_tables,
    "plant_labour_expense_share": reports.plant_labour_expense_share_from_tables,
    "month_end_labour_close": runs.month_end_labour_close,
    "nightly_stock_repair": repairs.nightly_stock_repair,
    "expiring_pallets": repairs.expiring_pallets_from_tables,
    "quarantine_missing_location_history": repairs.quarantine_missing_location_history,
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    base = data_dir(request.param)
    return base, duck(base)


# The streams' statements are checked against the streams by the entry tests.
STREAMS = {"employee_total_hours_stream", "customer_costing_month_stream", "load_order_history_stream", "load_location_history_stream"}


def test_every_statement_has_a_job():
    assert set(statements()) - STREAMS <= set(JOBS)


# On the odd tables an extract file repeats a key the fact already holds, so this load must stop.
MUST_STOP_ON_ODD = {"load_location_history"}


@pytest.mark.parametrize("name", sorted(set(statements()) - STREAMS))
def test_job_matches_statement(spark, scale, name):
    base, con = scale
    if name in MUST_STOP_ON_ODD and base.rstrip("/").endswith("odd"):
        with pytest.raises(Exception, match="ambiguous merge"):
            JOBS[name](spark, base).collect()
        return
    problem = diff(JOBS[name](spark, base), con, statements()[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", ["employee_total_hours", "employee_hour_shares", "customer_total_hours",
                                  "load_order_history", "double_stack_tasks_employee"])
def test_results_are_not_trivially_empty(spark, name):
    assert JOBS[name](spark, data_dir("sf0.01")).count() > 0
