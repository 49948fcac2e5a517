"""Index of the DuckDB statements that state what each job returns (used by the tests)."""

from palletwise.plans import costing_sql as C
from palletwise.plans import labour_sql as W
from palletwise.plans import loads_sql as L
from palletwise.plans import repairs_sql as P
from palletwise.plans import reports_sql as R


def statements() -> dict[str, str]:
    return {
        "valid_tasks_month": C.VALID_TASKS_MONTH_SQL,
        "task_durations": C.TASK_DURATIONS_SQL,
        "invalid_task_intervals": C.INVALID_TASK_INTERVALS_SQL,
        "break_deductions": C.BREAK_DEDUCTIONS_SQL,
        "employee_total_hours": C.EMPLOYEE_TOTAL_HOURS_SQL,
        "double_stack_tasks_employee": C.DOUBLE_STACK_TASKS_EMPLOYEE_SQL,
        "double_stack_tasks_customer": C.DOUBLE_STACK_TASKS_CUSTOMER_SQL,
        "full_pallet_lines": C.FULL_PALLET_LINES_SQL,
        "employee_case_pick_hours": C.EMPLOYEE_CASE_PICK_HOURS_SQL,
        "employee_blast_freeze_hours": C.EMPLOYEE_BLAST_FREEZE_HOURS_SQL,
        "employee_handling_hours": C.EMPLOYEE_HANDLING_HOURS_SQL,
        "employee_hour_shares": C.EMPLOYEE_HOUR_SHARES_SQL,
        "plant_activity_hours": C.PLANT_ACTIVITY_HOURS_SQL,
        "monthly_wages_by_user": C.MONTHLY_WAGES_BY_USER_SQL,
        "employee_wage_allocation": C.EMPLOYEE_WAGE_ALLOCATION_SQL,
        "unallocated_wages": C.UNALLOCATED_WAGES_SQL,
        "task_location_pairs": C.TASK_LOCATION_PAIRS_SQL,
        "tasks_without_known_location": C.TASKS_WITHOUT_KNOWN_LOCATION_SQL,
        "customer_total_hours": C.CUSTOMER_TOTAL_HOURS_SQL,
        "customer_case_pick_hours": C.CUSTOMER_CASE_PICK_HOURS_SQL,
        "customer_handling_hours": C.CUSTOMER_HANDLING_HOURS_SQL,
        "customer_wage_allocation": C.CUSTOMER_WAGE_ALLOCATION_SQL,
        "customer_labour_cost": C.CUSTOMER_LABOUR_COST_SQL,
        "late_task_arrivals": C.LATE_TASK_ARRIVALS_SQL,
        "wms_costing_all_months": C.EMPLOYEE_HOUR_SHARES_ALL_MONTHS_SQL,
        "customer_costing_all_months": C.CUSTOMER_HOURS_ALL_MONTHS_SQL,
        "employee_total_hours_stream": C.EMPLOYEE_TOTAL_HOURS_ALL_MONTHS_SQL,
        "load_order_history_stream": ("SELECT plant_id, customer_id, ticket_id, lot_id, lot_extended_id, quantity, ship_date, "
                                      "last_maintenance_datetime, rrn, sourcedbms, cdw_ins_dt, cdw_upd_dt FROM ("
                                      + L.LOAD_ORDER_HISTORY_SQL + ")"),
        "wages_without_hours": C.WAGES_WITHOUT_HOURS_SQL,
        "wms_employee_costing_month": C.EMPLOYEE_WAGE_ALLOCATION_SQL,
        "wms_customer_costing_month": C.CUSTOMER_WAGE_ALLOCATION_SQL,
        "ledger_long": R.LEDGER_LONG_SQL,
        "expense_by_month": R.EXPENSE_BY_MONTH_SQL,
        "ledger_unpaired_months": R.LEDGER_UNPAIRED_MONTHS_SQL,
        "stage_order_extract": L.STAGE_ORDER_EXTRACT_SQL,
        "stage_location_extract": L.STAGE_LOCATION_EXTRACT_SQL,
        "rejected_order_extract_rows": L.REJECTED_ORDER_EXTRACT_ROWS_SQL,
        "packed_date_decode_failures": L.PACKED_DATE_DECODE_FAILURES_SQL,
        "load_order_history": L.LOAD_ORDER_HISTORY_SQL,
        "order_history_load_counts": L.ORDER_HISTORY_LOAD_COUNTS_SQL,
        "load_location_file": L.LOAD_LOCATION_FILE_SQL,
        "load_location_history": L.LOAD_LOCATION_HISTORY_SQL,
        "load_location_history_stream": L.LOAD_LOCATION_HISTORY_STREAM_SQL,
        "apply_newer_location_changes": L.APPLY_NEWER_LOCATION_CHANGES_SQL,
        "insert_new_locations": L.INSERT_NEW_LOCATIONS_SQL,
        "current_pallet_location": L.CURRENT_PALLET_LOCATION_SQL,
        "products_picked_together": R.PRODUCTS_PICKED_TOGETHER_SQL,
        "employee_performance": W.EMPLOYEE_PERFORMANCE_SQL,
        "order_ticket_labour": W.order_ticket_labour(L.LOAD_ORDER_HISTORY_SQL),
        "order_line_versions": W.ORDER_LINE_VERSIONS_SQL,
        "plant_labour_expense_share": W.PLANT_LABOUR_EXPENSE_SHARE_SQL.format(ledger=R.LEDGER_LONG_SQL),
        "month_end_labour_close": W.MONTH_END_LABOUR_CLOSE_SQL.format(employees=C.EMPLOYEE_WAGE_ALLOCATION_SQL, customers=C.CUSTOMER_LABOUR_COST_SQL),
        "customer_costing_month_stream": C.CUSTOMER_HOURS_ALL_MONTHS_SQL,
        "nightly_stock_repair": P.NIGHTLY_STOCK_REPAIR_SQL,
        "expiring_pallets": P.EXPIRING_PALLETS_SQL,
        "quarantine_missing_location_history": L.QUARANTINE_MISSING_LOCATION_HISTORY_SQL,
    }
