"""DuckDB statements of what the labour figures, the monthly close and the order versions return (test oracles)."""

_MINUTES = "date_diff('minute', lock_datetime, quantity_datetime)"
_VALID = f"""(SELECT *, trim("user") AS u, {_MINUTES} AS m, CAST(year(lock_datetime) AS INTEGER) AS y, CAST(month(lock_datetime) AS INTEGER) AS mo
    FROM fact_task_history WHERE trim("user") NOT IN ('AUTOLOC', 'System') AND {_MINUTES} BETWEEN 0 AND 1440)"""

EMPLOYEE_PERFORMANCE_SQL = f"""
WITH work AS (SELECT *, avg(m) OVER (PARTITION BY plant_id, qualifier_type, y, mo) AS usual
              FROM {_VALID} WHERE customer_id <> 0 AND qualifier_type NOT IN ('BR', 'LU'))
SELECT plant_id, u AS "user", y AS year, mo AS month, count(*) AS tasks, CAST(sum(m) AS BIGINT) AS actual_minutes, sum(usual) AS expected_minutes,
       CASE WHEN sum(m) <> 0 THEN sum(usual) / sum(m) * 100 END AS performance_pct
FROM work GROUP BY ALL"""

ORDER_TICKET_LABOUR_SQL = """
SELECT plant_id, ticket_id, order_lines, quantity, coalesce(t.tasks, 0) AS tasks, coalesce(t.task_minutes, 0) AS task_minutes,
       CASE WHEN quantity <> 0 THEN coalesce(t.task_minutes, 0) / quantity END AS minutes_per_unit
FROM (SELECT plant_id, ticket_id, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({orders}) GROUP BY ALL) o
LEFT JOIN (SELECT plant_id, ticket_id, count(*) AS tasks, CAST(sum(m) AS BIGINT) AS task_minutes FROM {valid} GROUP BY ALL) t
USING (plant_id, ticket_id)"""


def order_ticket_labour(orders: str) -> str:
    """The statement over the rows of the order-history fact that ``orders`` selects."""
    return ORDER_TICKET_LABOUR_SQL.format(orders=orders, valid=_VALID)


PLANT_LABOUR_EXPENSE_SHARE_SQL = """
WITH amounts AS (
    SELECT process_level AS plant_id, year(person_end_date) AS y, month(person_end_date) AS m, wage_amount AS wage, 0 AS expense
    FROM hr_dim_wages WHERE wage_amount IS NOT NULL
    UNION ALL SELECT plant_id, fiscal_year, month_number, 0, CASE side WHEN 'DEBIT' THEN amount ELSE -amount END FROM ({ledger}))
SELECT plant_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, sum(wage) AS wages, sum(expense) AS expense,
       CASE WHEN sum(expense) > 0 THEN CAST(sum(wage) AS DOUBLE) / CAST(sum(expense) AS DOUBLE) * 100 ELSE 0 END AS labour_share_pct
FROM amounts GROUP BY ALL"""

_KEY = "sourcedbms, hspnt, hscus, hstic, hslot, hsltx, hssdt, rrn"
ORDER_LINE_VERSIONS_SQL = f"""
WITH accepted AS (
    SELECT * FROM hsdetl_extract WHERE hscus IS NOT NULL QUALIFY count(*) OVER (PARTITION BY dl_file_name, {_KEY}) = 1),
changes AS (
    SELECT *, row_number() OVER w = 1 OR hsqty IS DISTINCT FROM lag(hsqty) OVER w OR hsdif IS DISTINCT FROM lag(hsdif) OVER w
                  OR hssts IS DISTINCT FROM lag(hssts) OVER w AS changed
    FROM accepted WINDOW w AS (PARTITION BY {_KEY} ORDER BY dl_file_name))
SELECT sourcedbms, hspnt AS plant_id, hscus AS customer_id, hstic AS ticket_id, hslot AS lot_id, hsltx AS lot_extended_id,
       hssdt AS ship_date_numeric, rrn, CAST(row_number() OVER v AS INTEGER) AS version, hsqty AS quantity, hsdif AS difference_flag,
       hssts AS status_flag, dl_file_name AS valid_from_file, lead(dl_file_name) OVER v AS valid_to_file
FROM changes WHERE changed WINDOW v AS (PARTITION BY {_KEY} ORDER BY dl_file_name)"""

MONTH_END_LABOUR_CLOSE_SQL = """
WITH parts AS (
    SELECT process_level AS plant_id, coalesce(wage_amount, 0) AS paid, 0 AS employee, 0 AS blast, 0 AS customer
    FROM hr_dim_wages WHERE year(person_end_date) = 2024 AND month(person_end_date) = 1
    UNION ALL SELECT plant_id, 0, coalesce(case_pick_wage_user, 0) + coalesce(blast_freeze_wage_user, 0) + coalesce(handling_wage_user, 0),
                     coalesce(blast_freeze_wage_user, 0), 0 FROM ({employees})
    UNION ALL SELECT plant_id, 0, 0, 0, coalesce(labour_wage, 0) FROM ({customers}))
SELECT plant_id, 1 AS month, 2024 AS year, CAST(sum(paid) AS DECIMAL(28, 2)) AS wages_paid, sum(employee) AS employee_wages,
       sum(blast) AS blast_freeze_wages, sum(customer) AS customer_wages
FROM parts GROUP BY plant_id"""
