"""DuckDB SQL stating what each WMS costing job returns, for one period (the default one as constants).

Written directly from the job definitions, independently of the Spark plans, and used by the
tests as an oracle over the same Parquet tables (each registered as a view of its name).
"""

from palletwise import config

_HUMAN = "trim({c}) NOT IN ('AUTOLOC', 'System')"
_MIN = "date_diff('minute', {a}lock_datetime, {a}quantity_datetime)"
_CONTAINS = "b.plant_id = {c}.plant_id AND b.u = {c}.u AND b.lock_datetime >= {c}.lock_datetime AND b.quantity_datetime <= {c}.quantity_datetime"


def period_statements(_Y: int, _M: int) -> dict[str, str]:
    """The costing statements for one (year, month)."""
    _NY, _NM = (_Y + 1, 1) if _M == 12 else (_Y, _M + 1)
    _IN_MONTH = f"lock_datetime >= TIMESTAMP '{_Y:04d}-{_M:02d}-01' AND lock_datetime < TIMESTAMP '{_NY:04d}-{_NM:02d}-01'"
    _PERIOD_COLS = f"CAST({_M} AS INTEGER) AS month, CAST({_Y} AS INTEGER) AS year"
    _VALID = f"""v AS (
      SELECT *, trim("user") AS u, {_MIN.format(a='')} AS m, coalesce(customer_id <> 0, false) AS bill
      FROM fact_task_history
      WHERE {_IN_MONTH} AND {_HUMAN.format(c='"user"')} AND {_MIN.format(a='')} BETWEEN 0 AND 1440)"""

    _BREAKS = """b AS (SELECT DISTINCT plant_id, customer_id, task_id, qualifier_type, u, lock_date, lock_time, lock_datetime,
                     quantity_date, quantity_time, quantity_datetime, m FROM v WHERE qualifier_type IN ('BR', 'LU')),
    c AS (SELECT DISTINCT plant_id, customer_id, task_id, qualifier_type, u, lock_date, lock_time, lock_datetime,
                     quantity_date, quantity_time, quantity_datetime, ticket_id, license FROM v WHERE qualifier_type IN ('BP', 'RO', 'PL'))"""

    _DS_EMP = f"""ds_lines AS (
      SELECT DISTINCT plant_id, customer_id, user_id, task_id, cube, sequence_number, inbound_license, rrn, product_id, lock_date, lock_datetime
      FROM fact_task_history_details
      WHERE qualifier_id = 'BP' AND {_IN_MONTH} AND {_HUMAN.format(c='user_id')} AND {_MIN.format(a='')} BETWEEN 0 AND 1440),
    ds_groups AS (SELECT plant_id, customer_id, user_id, task_id, lock_date FROM ds_lines
                  GROUP BY plant_id, customer_id, user_id, task_id, lock_date HAVING count(*) = 2),
    ds AS (
      SELECT DISTINCT g.task_id FROM ds_groups g
      WHERE EXISTS (SELECT 1 FROM fact_task_history t WHERE t.plant_id = g.plant_id AND t.customer_id = g.customer_id
                      AND t.task_id = g.task_id AND t.qualifier_type = 'BP' AND month(t.lock_datetime) = {_M})
        AND EXISTS (SELECT 1 FROM dim_customer_profile p WHERE p.customer_id = g.customer_id AND trim(p.guideline) = 'RF051D')
        AND EXISTS (SELECT 1 FROM fact_task_history_details d
                    JOIN dim_product_master pm ON pm.customer_id = d.customer_id AND pm.product_id = d.product_id
                                              AND pm.pallet_factor = d.quantity
                    WHERE d.plant_id = g.plant_id AND d.customer_id = g.customer_id AND d.task_id = g.task_id
                      AND year(d.lock_datetime) = {_Y} AND {_HUMAN.format(c='d.user_id')}
                      AND {_MIN.format(a='d.')} BETWEEN 0 AND 1440))"""

    _DS_CUST = f"""dc_lines AS (
      SELECT DISTINCT d.plant_id, d.customer_id, d.user_id, d.task_id, d.cube, d.sequence_number, d.inbound_license, d.rrn,
             d.product_id, d.lock_date, d.lock_datetime
      FROM fact_task_history_details d
      JOIN dim_product_master pm ON pm.customer_id = d.customer_id AND pm.product_id = d.product_id AND pm.pallet_factor = d.quantity
      WHERE d.qualifier_id = 'BP' AND d.{_IN_MONTH} AND {_HUMAN.format(c='d.user_id')} AND {_MIN.format(a='d.')} BETWEEN 0 AND 1440),
    dc_groups AS (SELECT plant_id, customer_id, user_id, task_id, lock_date FROM dc_lines
                  GROUP BY plant_id, customer_id, user_id, task_id, lock_date HAVING count(*) = 2),
    dc AS (
      SELECT DISTINCT g.plant_id, g.customer_id, trim(t."user") AS u, g.task_id
      FROM dc_groups g JOIN fact_task_history t
        ON t.plant_id = g.plant_id AND t.customer_id = g.customer_id AND t.task_id = g.task_id
       AND trim(t."user") = trim(g.user_id) AND t.{_IN_MONTH}
      WHERE EXISTS (SELECT 1 FROM dim_customer_profile p WHERE p.customer_id = g.customer_id AND trim(p.guideline) = 'RF051D'))"""

    _TOTAL = f"""tot_d AS (SELECT b.plant_id, b.u, sum(b.m) AS ded FROM b JOIN c ON {_CONTAINS.format(c='c')} GROUP BY b.plant_id, b.u),
    tot_g AS (SELECT plant_id, u, sum(m) AS gross FROM v WHERE bill AND qualifier_type NOT IN ('RO', 'PA', 'RA') GROUP BY plant_id, u),
    tot AS (SELECT g.plant_id, g.u, CAST((g.gross - coalesce(d.ded, 0)) / 60 AS DOUBLE) AS total_hours_emp
            FROM tot_g g LEFT JOIN tot_d d ON g.plant_id = d.plant_id AND g.u = d.u)"""

    _CASE_PICK = f"""cp_c AS (SELECT * FROM c WHERE task_id NOT IN (SELECT task_id FROM ds)),
    cp_d AS (SELECT b.plant_id, b.u, sum(b.m) AS ded FROM b JOIN cp_c ON {_CONTAINS.format(c='cp_c')} GROUP BY b.plant_id, b.u),
    cp_g AS (SELECT plant_id, u, sum(m) AS gross FROM v
             WHERE bill AND qualifier_type IN ('BP', 'PL', 'LP', 'BA', 'OP', 'PT', 'RP') AND task_id NOT IN (SELECT task_id FROM ds)
             GROUP BY plant_id, u),
    cp AS (SELECT g.plant_id, g.u, CAST((g.gross - coalesce(d.ded, 0)) / 60 AS DOUBLE) AS case_pick_hours_user
           FROM cp_g g LEFT JOIN cp_d d ON g.plant_id = d.plant_id AND g.u = d.u)"""

    _BLAST = """bf_a AS (SELECT v.plant_id, v.u, sum(v.m) AS a FROM v
              JOIN dim_location_master l ON l.plant_id = v.plant_id AND (l.location = v.to_location OR l.location = v.from_location)
              WHERE v.bill AND l.qualifier = 'BL' GROUP BY v.plant_id, v.u),
    bf_b AS (SELECT plant_id, u, sum(m) AS bb FROM v WHERE bill AND qualifier_type = 'SP' GROUP BY plant_id, u),
    bf AS (SELECT coalesce(x.plant_id, y.plant_id) AS plant_id, coalesce(x.u, y.u) AS u,
                  CAST(CASE WHEN x.a IS NULL THEN y.bb WHEN y.bb IS NULL THEN x.a WHEN x.a = y.bb THEN x.a ELSE x.a + y.bb END AS DOUBLE) / 60
                  AS blast_freeze_hours_user
           FROM bf_a x FULL OUTER JOIN bf_b y ON x.plant_id = y.plant_id AND x.u = y.u)"""

    _SHARES = """sh AS (
      SELECT t.plant_id, t.u, coalesce(p.case_pick_hours_user, 0.0) AS case_pick_hours_user,
             coalesce(f.blast_freeze_hours_user, 0.0) AS blast_freeze_hours_user,
             t.total_hours_emp - coalesce(p.case_pick_hours_user, 0.0) - coalesce(f.blast_freeze_hours_user, 0.0) AS handling_hours_user,
             t.total_hours_emp
      FROM tot t LEFT JOIN cp p ON t.plant_id = p.plant_id AND t.u = p.u LEFT JOIN bf f ON t.plant_id = f.plant_id AND t.u = f.u),
    shp AS (
      SELECT *, CASE WHEN total_hours_emp > 0 THEN case_pick_hours_user / total_hours_emp * 100 ELSE 0.0 END AS case_pick_user_hours_pct,
             CASE WHEN total_hours_emp > 0 THEN blast_freeze_hours_user / total_hours_emp * 100 ELSE 0.0 END AS blast_freeze_user_hours_pct,
             CASE WHEN total_hours_emp > 0 THEN handling_hours_user / total_hours_emp * 100 ELSE 0.0 END AS handling_user_hours_pct
      FROM sh)"""

    _WAGES = """wg AS (
      SELECT r.plant_id, w.employee_id, trim(r."user") AS u, r.user_id, CAST(month(w.person_end_date) AS INTEGER) AS month,
             CAST(year(w.person_end_date) AS INTEGER) AS year, w.dst_account AS account, w.dst_sub_acct AS subaccount,
             CAST(sum(w.wage_amount) AS DECIMAL(28, 2)) AS employee_monthly_wage_amount
      FROM hr_dim_wages w JOIN dim_rf_user r ON r.employee_number = w.employee_id AND r.plant_id = w.process_level
      WHERE trim(r."user") NOT IN ('AUTOLOC', 'System')
      GROUP BY r.plant_id, w.employee_id, trim(r."user"), r.user_id, month(w.person_end_date), year(w.person_end_date), w.dst_account, w.dst_sub_acct)"""

    _ALLOC = f"""ea AS (
      SELECT s.plant_id, s.u, w.account, w.subaccount, s.case_pick_hours_user, s.blast_freeze_hours_user, s.handling_hours_user,
             s.total_hours_emp,
             CAST(s.case_pick_user_hours_pct * w.employee_monthly_wage_amount / 100 AS DOUBLE) AS case_pick_wage_user,
             CAST(s.blast_freeze_user_hours_pct * w.employee_monthly_wage_amount / 100 AS DOUBLE) AS blast_freeze_wage_user,
             CAST(s.handling_user_hours_pct * w.employee_monthly_wage_amount / 100 AS DOUBLE) AS handling_wage_user,
             CAST(coalesce(w.employee_monthly_wage_amount, 0) AS DECIMAL(28, 2)) AS employee_monthly_wage_amount
      FROM shp s LEFT JOIN wg w ON w.plant_id = s.plant_id AND w.u = s.u AND w.month = {_M} AND w.year = {_Y})"""

    _CUST_TOTAL = f"""ct_g AS (SELECT v.plant_id, v.customer_id, v.u, sum(v.m) AS gross FROM v
              JOIN dim_location_master l ON l.plant_id = v.plant_id AND (l.location = v.to_location OR l.location = v.from_location)
              WHERE v.bill AND v.qualifier_type NOT IN ('RO', 'PA', 'RA') AND l.qualifier IS NOT NULL AND l.qualifier <> 'BL'
              GROUP BY v.plant_id, v.customer_id, v.u),
    ct_d AS (SELECT b.plant_id, c.customer_id, b.u, sum(b.m) AS ded FROM b JOIN c ON {_CONTAINS.format(c='c')}
             GROUP BY b.plant_id, c.customer_id, b.u),
    ct AS (SELECT g.plant_id, g.customer_id, g.u, CAST((g.gross - coalesce(d.ded, 0)) / 60 AS DOUBLE) AS total_hours_cust
           FROM ct_g g LEFT JOIN ct_d d ON g.plant_id = d.plant_id AND g.customer_id = d.customer_id AND g.u = d.u)"""

    _CUST_PICK = f"""cc_c AS (SELECT * FROM c WHERE task_id NOT IN (SELECT task_id FROM ds)),
    cc_d AS (SELECT b.plant_id, cc_c.customer_id, b.u, sum(b.m) AS ded FROM b JOIN cc_c ON {_CONTAINS.format(c='cc_c')}
             GROUP BY b.plant_id, cc_c.customer_id, b.u),
    cc_g AS (SELECT plant_id, customer_id, u, sum(m) AS gross FROM v
             WHERE bill AND qualifier_type IN ('BP', 'PL', 'LP', 'BA', 'OP', 'PT', 'RP')
               AND NOT EXISTS (SELECT 1 FROM dc WHERE dc.plant_id = v.plant_id AND dc.customer_id = v.customer_id
                               AND dc.u = v.u AND dc.task_id = v.task_id)
             GROUP BY plant_id, customer_id, u),
    cc AS (SELECT g.plant_id, g.customer_id, g.u, CAST((g.gross - coalesce(d.ded, 0)) / 60 AS DOUBLE) AS case_pick_hours_cust
           FROM cc_g g LEFT JOIN cc_d d ON g.plant_id = d.plant_id AND g.customer_id = d.customer_id AND g.u = d.u)"""

    _CUST_HANDLING = """ch AS (SELECT t.plant_id, t.customer_id, t.u, t.total_hours_cust - coalesce(p.case_pick_hours_cust, 0.0) AS handling_hours_cust
           FROM ct t LEFT JOIN cc p ON t.plant_id = p.plant_id AND t.customer_id = p.customer_id AND t.u = p.u)"""

    _CUST_ALLOC = """hh AS (SELECT *, sum(handling_hours_cust) OVER (PARTITION BY plant_id, u) AS tt FROM ch),
    hw AS (SELECT hh.plant_id, hh.customer_id, hh.u, ea.account, ea.subaccount,
                  CASE WHEN hh.tt > 0 THEN hh.handling_hours_cust / hh.tt * ea.handling_wage_user ELSE 0.0 END AS handling_cust_user_wage
           FROM hh LEFT JOIN ea ON ea.plant_id = hh.plant_id AND ea.u = hh.u),
    pp AS (SELECT *, sum(case_pick_hours_cust) OVER (PARTITION BY plant_id, u) AS tt FROM cc),
    pw AS (SELECT pp.plant_id, pp.customer_id, pp.u,
                  CASE WHEN pp.tt > 0 THEN pp.case_pick_hours_cust / pp.tt * ea.case_pick_wage_user ELSE 0.0 END AS case_pick_cust_user_wage
           FROM pp LEFT JOIN ea ON ea.plant_id = pp.plant_id AND ea.u = pp.u),
    ca AS (SELECT hw.plant_id, hw.customer_id, hw.u, hw.account, hw.subaccount, pw.case_pick_cust_user_wage, hw.handling_cust_user_wage
           FROM hw LEFT JOIN pw ON pw.plant_id = hw.plant_id AND pw.customer_id = hw.customer_id AND pw.u = hw.u)"""


    VALID_TASKS_MONTH_SQL = f"""
    WITH {_VALID}
    SELECT plant_id, customer_id, ticket_id, task_id, qualifier_type, u AS "user", license, lock_date, lock_time, lock_datetime,
           quantity_date, quantity_time, quantity_datetime, from_location, to_location, actual_quantity, sourcedbms, cdw_ins_dt,
           m AS task_minutes, bill AS billable
    FROM v"""

    TASK_DURATIONS_SQL = f"""
    SELECT plant_id, task_id, qualifier_type, lock_datetime, quantity_datetime, {_MIN.format(a='')} AS task_minutes,
           CAST({_MIN.format(a='')} AS DOUBLE) / 60 AS task_hours
    FROM fact_task_history"""

    INVALID_TASK_INTERVALS_SQL = f"""
    SELECT plant_id, customer_id, task_id, qualifier_type, trim("user") AS "user", lock_datetime, quantity_datetime,
           {_MIN.format(a='')} AS task_minutes,
           CASE WHEN quantity_datetime IS NULL THEN 'no_end' WHEN {_MIN.format(a='')} < 0 THEN 'negative' ELSE 'over_24h' END AS reason
    FROM fact_task_history
    WHERE {_HUMAN.format(c='"user"')} AND (quantity_datetime IS NULL OR {_MIN.format(a='')} < 0 OR {_MIN.format(a='')} > 1440)"""

    BREAK_DEDUCTIONS_SQL = f"""
    WITH {_VALID}, {_BREAKS}
    SELECT b.plant_id, b.u AS "user", {_PERIOD_COLS}, count(*) AS pairs, CAST(sum(b.m) AS BIGINT) AS break_minutes
    FROM b JOIN c ON {_CONTAINS.format(c='c')}
    GROUP BY b.plant_id, b.u"""

    EMPLOYEE_TOTAL_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_TOTAL}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, total_hours_emp FROM tot"""

    DOUBLE_STACK_TASKS_EMPLOYEE_SQL = f"""
    WITH {_DS_EMP}
    SELECT task_id FROM ds"""

    DOUBLE_STACK_TASKS_CUSTOMER_SQL = f"""
    WITH {_DS_CUST}
    SELECT plant_id, customer_id, u AS "user", task_id, {_PERIOD_COLS} FROM dc"""

    FULL_PALLET_LINES_SQL = f"""
    SELECT d.plant_id, d.customer_id, d.user_id, d.task_id, d.sequence_number, d.rrn, d.product_id, d.quantity, d.lock_datetime,
           pm.pallet_factor
    FROM fact_task_history_details d
    JOIN dim_product_master pm ON pm.customer_id = d.customer_id AND pm.product_id = d.product_id AND pm.pallet_factor = d.quantity
    WHERE d.qualifier_id = 'BP' AND d.{_IN_MONTH}"""

    EMPLOYEE_CASE_PICK_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_CASE_PICK}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, case_pick_hours_user FROM cp"""

    EMPLOYEE_BLAST_FREEZE_HOURS_SQL = f"""
    WITH {_VALID}, {_BLAST}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, blast_freeze_hours_user FROM bf"""

    EMPLOYEE_HANDLING_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_TOTAL}, {_CASE_PICK}, {_BLAST}, {_SHARES}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, handling_hours_user FROM sh"""

    EMPLOYEE_HOUR_SHARES_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_TOTAL}, {_CASE_PICK}, {_BLAST}, {_SHARES}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, case_pick_hours_user, blast_freeze_hours_user, handling_hours_user,
           total_hours_emp, case_pick_user_hours_pct, blast_freeze_user_hours_pct, handling_user_hours_pct
    FROM shp"""

    PLANT_ACTIVITY_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_TOTAL}, {_CASE_PICK}, {_BLAST}, {_SHARES}
    SELECT plant_id, {_PERIOD_COLS}, count(*) AS users, sum(total_hours_emp) AS total_hours,
           sum(case_pick_hours_user) AS case_pick_hours, sum(blast_freeze_hours_user) AS blast_freeze_hours,
           sum(handling_hours_user) AS handling_hours
    FROM shp GROUP BY plant_id"""

    MONTHLY_WAGES_BY_USER_SQL = f"""
    WITH {_WAGES}
    SELECT plant_id, employee_id, u AS "user", user_id, month, year, account, subaccount, employee_monthly_wage_amount FROM wg"""

    EMPLOYEE_WAGE_ALLOCATION_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_TOTAL}, {_CASE_PICK}, {_BLAST}, {_SHARES}, {_WAGES}, {_ALLOC}
    SELECT plant_id, u AS "user", {_PERIOD_COLS}, account, subaccount, case_pick_hours_user, blast_freeze_hours_user,
           handling_hours_user, total_hours_emp, case_pick_wage_user, blast_freeze_wage_user, handling_wage_user,
           employee_monthly_wage_amount
    FROM ea"""

    UNALLOCATED_WAGES_SQL = """
    SELECT w.employee_id, w.process_level, w.person_end_date, CAST(month(w.person_end_date) AS INTEGER) AS month,
           CAST(year(w.person_end_date) AS INTEGER) AS year, w.dst_account, w.dst_sub_acct, w.wage_amount,
           CASE WHEN NOT EXISTS (SELECT 1 FROM dim_rf_user r WHERE r.employee_number = w.employee_id AND r.plant_id = w.process_level)
                THEN 'no_user' ELSE 'system_user' END AS reason
    FROM hr_dim_wages w
    WHERE NOT EXISTS (SELECT 1 FROM dim_rf_user r WHERE r.employee_number = w.employee_id AND r.plant_id = w.process_level
                        AND trim(r."user") NOT IN ('AUTOLOC', 'System'))"""

    TASK_LOCATION_PAIRS_SQL = f"""
    WITH {_VALID}
    SELECT v.plant_id, v.task_id, v.customer_id, v.qualifier_type, v.u AS "user", v.from_location, v.to_location, v.m AS task_minutes,
           l.location, l.qualifier,
           CASE WHEN l.location = v.to_location AND l.location = v.from_location THEN 'both'
                WHEN l.location = v.to_location THEN 'to' ELSE 'from' END AS matched_end
    FROM v JOIN dim_location_master l ON l.plant_id = v.plant_id AND (l.location = v.to_location OR l.location = v.from_location)"""

    TASKS_WITHOUT_KNOWN_LOCATION_SQL = f"""
    WITH {_VALID}
    SELECT plant_id, customer_id, task_id, qualifier_type, u AS "user", from_location, to_location, lock_datetime
    FROM v
    WHERE bill AND NOT EXISTS (SELECT 1 FROM dim_location_master l WHERE l.plant_id = v.plant_id
                                 AND (l.location = v.to_location OR l.location = v.from_location))"""

    CUSTOMER_TOTAL_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_CUST_TOTAL}
    SELECT plant_id, customer_id, u AS "user", {_PERIOD_COLS}, total_hours_cust FROM ct"""

    CUSTOMER_CASE_PICK_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_DS_CUST}, {_CUST_PICK}
    SELECT plant_id, customer_id, u AS "user", {_PERIOD_COLS}, case_pick_hours_cust FROM cc"""

    CUSTOMER_HANDLING_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_DS_CUST}, {_CUST_TOTAL}, {_CUST_PICK}, {_CUST_HANDLING}
    SELECT plant_id, customer_id, u AS "user", {_PERIOD_COLS}, handling_hours_cust FROM ch"""

    _CUSTOMER_ALLOCATION_CTES = (f"WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_DS_CUST}, {_TOTAL}, {_CASE_PICK}, {_BLAST}, {_SHARES}, "
                                 f"{_WAGES}, {_ALLOC}, {_CUST_TOTAL}, {_CUST_PICK}, {_CUST_HANDLING}, {_CUST_ALLOC}")

    CUSTOMER_WAGE_ALLOCATION_SQL = f"""
    {_CUSTOMER_ALLOCATION_CTES}
    SELECT plant_id, customer_id, u AS "user", {_PERIOD_COLS}, account, subaccount, case_pick_cust_user_wage, handling_cust_user_wage
    FROM ca"""

    CUSTOMER_LABOUR_COST_SQL = f"""
    {_CUSTOMER_ALLOCATION_CTES}
    SELECT plant_id, customer_id, {_PERIOD_COLS}, sum(case_pick_cust_user_wage) AS case_pick_wage,
           sum(handling_cust_user_wage) AS handling_wage,
           coalesce(sum(case_pick_cust_user_wage), 0.0) + coalesce(sum(handling_cust_user_wage), 0.0) AS labour_wage,
           count(DISTINCT u) AS users
    FROM ca GROUP BY plant_id, customer_id"""

    LATE_TASK_ARRIVALS_SQL = """
    SELECT plant_id, CAST(year(lock_datetime) AS INTEGER) AS year, CAST(month(lock_datetime) AS INTEGER) AS month,
           count(*) AS task_rows,
           count(*) FILTER (WHERE date_diff('day', CAST(lock_datetime AS DATE), CAST(cdw_ins_dt AS DATE)) >= 2) AS late_rows,
           CAST(max(date_diff('day', CAST(lock_datetime AS DATE), CAST(cdw_ins_dt AS DATE)))
                FILTER (WHERE date_diff('day', CAST(lock_datetime AS DATE), CAST(cdw_ins_dt AS DATE)) >= 2) AS INTEGER) AS max_days_late,
           count(*) FILTER (WHERE date_diff('day', CAST(lock_datetime AS DATE), CAST(cdw_ins_dt AS DATE)) >= 2) / count(*) AS late_share
    FROM fact_task_history
    GROUP BY plant_id, year(lock_datetime), month(lock_datetime)"""

    WAGES_WITHOUT_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_TOTAL}, {_WAGES}
    SELECT plant_id, employee_id, u AS "user", user_id, month, year, account, subaccount, employee_monthly_wage_amount
    FROM wg
    WHERE year = {_Y} AND month = {_M} AND NOT EXISTS (SELECT 1 FROM tot WHERE tot.plant_id = wg.plant_id AND tot.u = wg.u)"""
    CUSTOMER_ALL_HOURS_SQL = f"""
    WITH {_VALID}, {_BREAKS}, {_DS_EMP}, {_DS_CUST}, {_CUST_TOTAL}, {_CUST_PICK}
    SELECT t.plant_id, t.customer_id, t.u AS "user", {_PERIOD_COLS}, t.total_hours_cust,
           coalesce(p.case_pick_hours_cust, 0.0) AS case_pick_hours_cust,
           t.total_hours_cust - coalesce(p.case_pick_hours_cust, 0.0) AS handling_hours_cust
    FROM ct t LEFT JOIN cc p ON t.plant_id = p.plant_id AND t.customer_id = p.customer_id AND t.u = p.u"""

    return {k: v for k, v in locals().items() if k.endswith("_SQL")}


_DEFAULT = period_statements(config.DEFAULT_YEAR, config.DEFAULT_MONTH)
globals().update(_DEFAULT)

# Months of the task history (July 2023 to December 2024), for the all-month backfills.
HISTORY_MONTHS = [(2023, m) for m in range(7, 13)] + [(2024, m) for m in range(1, 13)]


def _all_months(name: str, columns: str) -> str:
    parts = [f"SELECT {columns} FROM ({period_statements(y, m)[name]})" for y, m in HISTORY_MONTHS]
    return "\nUNION ALL\n".join(parts)


EMPLOYEE_TOTAL_HOURS_ALL_MONTHS_SQL = _all_months("EMPLOYEE_TOTAL_HOURS_SQL", '*')
EMPLOYEE_HOUR_SHARES_ALL_MONTHS_SQL = _all_months("EMPLOYEE_HOUR_SHARES_SQL", '*')
CUSTOMER_HOURS_ALL_MONTHS_SQL = _all_months("CUSTOMER_ALL_HOURS_SQL", '*')
