"""DuckDB SQL stating what the reports and extract jobs return, for the default parameters."""

from palletwise import config

_MONTHS = [m for m in config.MONTHS]

_DEBIT = " UNION ALL ".join(
    f"SELECT plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year, '{m.upper()}' AS month, "
    f"{i + 1} AS month_number, debit_amount_{m} AS amount FROM lawson_fact_expense WHERE debit_amount_{m} IS NOT NULL"
    for i, m in enumerate(_MONTHS))
_CREDIT = " UNION ALL ".join(
    f"SELECT plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year, '{m.upper()}' AS month, "
    f"{i + 1} AS month_number, credit_amount_{m} AS amount FROM lawson_fact_expense WHERE credit_amount_{m} IS NOT NULL"
    for i, m in enumerate(_MONTHS))
_CELLS = " UNION ALL ".join(
    f"SELECT plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year, '{m.upper()}' AS month, "
    f"debit_amount_{m} AS expense_debit, credit_amount_{m} AS expense_credit FROM lawson_fact_expense"
    for m in _MONTHS)

LEDGER_LONG_SQL = f"""
SELECT plant_id, department, gl_company, account_unit, account, sub_account, fiscal_year, side, month,
       CAST(month_number AS INTEGER) AS month_number, amount
FROM (SELECT *, 'DEBIT' AS side FROM ({_DEBIT}) UNION ALL SELECT *, 'CREDIT' AS side FROM ({_CREDIT}))"""

EXPENSE_BY_MONTH_SQL = f"""
SELECT d.plant_id, d.department, d.gl_company, d.account_unit, d.account, d.sub_account, d.fiscal_year, d.month,
       lpad(CAST(d.month_number AS VARCHAR), 2, '0') || '/01/' || CAST(d.fiscal_year AS VARCHAR) AS mmddyyyy,
       d.amount AS expense_debit, c.amount AS expense_credit
FROM ({_DEBIT}) d JOIN ({_CREDIT}) c
  ON d.plant_id = c.plant_id AND d.department = c.department AND d.gl_company = c.gl_company
 AND d.account_unit = c.account_unit AND d.account = c.account AND d.sub_account = c.sub_account
 AND d.fiscal_year = c.fiscal_year AND d.month = c.month"""

LEDGER_UNPAIRED_MONTHS_SQL = f"""
SELECT *, CASE WHEN (expense_debit IS NULL) <> (expense_credit IS NULL) THEN 'one_side' ELSE 'null_key' END AS reason
FROM ({_CELLS})
WHERE (expense_debit IS NULL) <> (expense_credit IS NULL)
   OR (expense_debit IS NOT NULL AND expense_credit IS NOT NULL
       AND (plant_id IS NULL OR department IS NULL OR gl_company IS NULL OR account_unit IS NULL OR account IS NULL
            OR sub_account IS NULL OR fiscal_year IS NULL))"""

PRODUCTS_PICKED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT plant_id, customer_id, task_id, product_id AS p FROM fact_task_history_details
              WHERE product_id IS NOT NULL AND quantity > 0),
alone AS (SELECT plant_id, customer_id, p, count(*) AS n FROM held GROUP BY ALL),
trips AS (SELECT plant_id, customer_id, count(DISTINCT task_id) AS t FROM held GROUP BY ALL)
SELECT x.plant_id, x.customer_id, x.p AS product_a, y.p AS product_b, count(*) AS trips_together, any_value(a.n) AS trips_a,
       any_value(b.n) AS trips_b, count(*) * any_value(t)::DOUBLE / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM held x JOIN held y ON x.plant_id = y.plant_id AND x.customer_id = y.customer_id AND x.task_id = y.task_id AND x.p < y.p
JOIN alone a ON a.plant_id = x.plant_id AND a.customer_id = x.customer_id AND a.p = x.p
JOIN alone b ON b.plant_id = y.plant_id AND b.customer_id = y.customer_id AND b.p = y.p
JOIN trips ON trips.plant_id = x.plant_id AND trips.customer_id = x.customer_id
GROUP BY x.plant_id, x.customer_id, x.p, y.p"""
