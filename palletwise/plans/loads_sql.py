"""DuckDB SQL stating what the extract staging, load and repair jobs return, for the default parameters."""

from palletwise import config

_NOW = config.DEFAULT_NOW.strftime("%Y-%m-%d %H:%M:%S")
_NOW_PACIFIC = config.DEFAULT_NOW_PACIFIC.strftime("%Y-%m-%d %H:%M:%S")
_STAMP = f"((TIMESTAMP '{_NOW_PACIFIC}' AT TIME ZONE 'America/Los_Angeles') AT TIME ZONE 'America/New_York')"


def _six(c: str) -> str:
    return f"lpad(CAST({c} AS VARCHAR), 6, '0')"


def _ship_date(cen: str, d: str) -> str:
    return (f"CASE WHEN {cen} BETWEEN 0 AND 99 AND {d} BETWEEN 0 AND 999999 THEN TRY_CAST(lpad(CAST({cen} AS VARCHAR), 2, '0') "
            f"|| substr({_six(d)}, 1, 2) || '-' || substr({_six(d)}, 3, 2) || '-' || substr({_six(d)}, 5, 2) AS DATE) END")


def _stamp_ts(d: str, t: str) -> str:
    return (f"CASE WHEN {d} BETWEEN 0 AND 999999 AND {t} BETWEEN 0 AND 235959 AND {t} % 10000 < 6000 AND {t} % 100 < 60 "
            f"THEN TRY_CAST('20' || substr({_six(d)}, 1, 2) || '-' || substr({_six(d)}, 3, 2) || '-' || substr({_six(d)}, 5, 2) "
            f"|| ' ' || substr({_six(t)}, 1, 2) || ':' || substr({_six(t)}, 3, 2) || ':' || substr({_six(t)}, 5, 2) AS TIMESTAMP) END")


_PAD = ("rrn AS dtl__capxrrn, dl_ins_dt, dl_ins_usr, CAST(NULL AS TIMESTAMP) AS cdc_ins_dt, CAST(NULL AS TIMESTAMP) AS cdc_upd_dt, "
        f"{_STAMP} AS cdw_ins_dt, 'ADF_USER' AS cdw_ins_usr, CAST(NULL AS TIMESTAMP) AS cdw_upd_dt, "
        "CAST(NULL AS VARCHAR) AS cdw_upd_usr, 'WMS' AS source_system")

STAGE_ORDER_EXTRACT_SQL = f"""
SELECT hspnt, hscus, hstic, hslot, hsltx, hsqty, hsdif, hssce, hssdt, hsflg, hstwt, hssts, hstime, hsmdte, hsmpgm, sourcedbms, {_PAD}
FROM hsdetl_extract WHERE dl_file_name = '{config.DEFAULT_ORDER_FILE}'"""

STAGE_LOCATION_EXTRACT_SQL = f"""
SELECT hlpnt, hlcus, hllot, hlltx, hlloc, hlqty, hllic, hlpid, hlref, hltql, hlsts, hltime, hlmdte, hlmpgm, sourcedbms, {_PAD}
FROM hsloca_extract WHERE dl_file_name = '{config.DEFAULT_LOCATION_FILE}'"""

_ORDER_KEY_NULL = ("(sourcedbms IS NULL OR hspnt IS NULL OR hscus IS NULL OR hstic IS NULL OR hslot IS NULL OR hsltx IS NULL "
                   "OR hssdt IS NULL OR rrn IS NULL)")
_ORDER_PART = "PARTITION BY dl_file_name, sourcedbms, hspnt, hscus, hstic, hslot, hsltx, hssdt, rrn"

REJECTED_ORDER_EXTRACT_ROWS_SQL = f"""
SELECT dl_file_name, sourcedbms, hspnt, hscus, hstic, hslot, hsltx, hssdt, rrn, hsqty,
       CASE WHEN {_ORDER_KEY_NULL} THEN 'null_key' ELSE 'repeated_key' END AS reason,
       CASE WHEN {_ORDER_KEY_NULL} THEN 1 ELSE n END AS occurrences
FROM (SELECT *, count(*) OVER ({_ORDER_PART}) AS n FROM hsdetl_extract)
WHERE {_ORDER_KEY_NULL} OR n > 1"""

PACKED_DATE_DECODE_FAILURES_SQL = f"""
SELECT 'hsdetl_extract' AS source, dl_file_name, rrn, 'ship_date' AS field, hssdt AS packed_date, CAST(NULL AS INTEGER) AS packed_time
FROM hsdetl_extract WHERE ({_ship_date('hssce', 'hssdt')}) IS NULL
UNION ALL
SELECT 'hsdetl_extract', dl_file_name, rrn, 'last_maintenance_datetime', hsmdte, hstime
FROM hsdetl_extract WHERE ({_stamp_ts('hsmdte', 'hstime')}) IS NULL
UNION ALL
SELECT 'hsloca_extract', dl_file_name, rrn, 'last_maintenance_datetime', hlmdte, hltime
FROM hsloca_extract WHERE ({_stamp_ts('hlmdte', 'hltime')}) IS NULL"""

_CLEAN = f"""cl AS (
  SELECT *, {_ship_date('hssce', 'hssdt')} AS ship_date, {_stamp_ts('hsmdte', 'hstime')} AS lmdt
  FROM (SELECT *, count(*) OVER ({_ORDER_PART}) AS n FROM hsdetl_extract WHERE NOT {_ORDER_KEY_NULL})
  WHERE n = 1)"""
_MERGE_PART = "PARTITION BY sourcedbms, hspnt, hscus, hstic, hslot, hsltx, ship_date, rrn"
_ORDER_COLS = ("hspnt AS plant_id, hscus AS customer_id, hstic AS ticket_id, hslot AS lot_id, hsltx AS lot_extended_id, "
               "hsqty AS quantity, hsdif AS difference_flag, hssce AS ship_century, hssdt AS ship_date_numeric, ship_date, "
               "hsflg AS indicator_flag, hstwt AS take_weight_flag, hssts AS status_flag, hstime AS last_maintenance_time, "
               "hsmdte AS last_maintenance_date, hsmpgm AS last_maintenance_program, lmdt AS last_maintenance_datetime, rrn, "
               "sourcedbms, 'WMS' AS source_system, dl_ins_dt, dl_ins_usr")

LOAD_ORDER_HISTORY_SQL = f"""
WITH {_CLEAN},
k AS (SELECT *, row_number() OVER ({_MERGE_PART} ORDER BY dl_file_name DESC) AS rn, count(*) OVER ({_MERGE_PART}) AS nf
      FROM cl WHERE ship_date IS NOT NULL)
SELECT {_ORDER_COLS}, TIMESTAMP '{_NOW}' AS cdw_ins_dt, 'ADF_USER' AS cdw_ins_usr,
       CASE WHEN nf > 1 THEN TIMESTAMP '{_NOW}' END AS cdw_upd_dt, CASE WHEN nf > 1 THEN 'ADF_USER' END AS cdw_upd_usr
FROM k WHERE rn = 1
UNION ALL
SELECT {_ORDER_COLS}, TIMESTAMP '{_NOW}', 'ADF_USER', CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR) FROM cl WHERE ship_date IS NULL"""

ORDER_HISTORY_LOAD_COUNTS_SQL = f"""
WITH {_CLEAN},
st AS (SELECT dl_file_name, count(*) AS staged FROM hsdetl_extract GROUP BY dl_file_name),
u AS (SELECT c.dl_file_name, count(*) AS kept,
             sum(CASE WHEN c.ship_date IS NOT NULL AND EXISTS (
                   SELECT 1 FROM cl p WHERE p.dl_file_name < c.dl_file_name AND p.sourcedbms = c.sourcedbms AND p.hspnt = c.hspnt
                     AND p.hscus = c.hscus AND p.hstic = c.hstic AND p.hslot = c.hslot AND p.hsltx = c.hsltx
                     AND p.ship_date = c.ship_date AND p.rrn = c.rrn) THEN 1 ELSE 0 END) AS updated
      FROM cl c GROUP BY c.dl_file_name)
SELECT CAST(row_number() OVER (ORDER BY st.dl_file_name) AS INTEGER) AS seq, st.dl_file_name, st.staged,
       st.staged - coalesce(u.kept, 0) AS rejected, CAST(coalesce(u.updated, 0) AS BIGINT) AS updated,
       CAST(coalesce(u.kept, 0) - coalesce(u.updated, 0) AS BIGINT) AS inserted
FROM st LEFT JOIN u ON u.dl_file_name = st.dl_file_name"""

_LOC_MAP = ("hlpnt AS plant_id, hlcus AS customer_id, hllot AS lot_id, hlltx AS extended_lot_id, hlloc AS location_id, "
            "hlqty AS location_quantity, hllic AS license_id, hlpid AS pallet_id, hlref AS reference_id, hltql AS qualifier, "
            "hlsts AS status_flag, hltime AS last_maintenance_time, hlmdte AS last_matinenance_date, "
            f"hlmpgm AS last_maintenance_program, {_stamp_ts('hlmdte', 'hltime')} AS last_maintenance_datetime, rrn, sourcedbms, "
            "dl_ins_dt, dl_ins_usr, dl_file_name")
_LOC_KEY_EQ = ("{a}.sourcedbms = {b}.sourcedbms AND {a}.plant_id = {b}.plant_id AND {a}.customer_id = {b}.customer_id "
               "AND {a}.lot_id = {b}.lot_id AND {a}.extended_lot_id = {b}.extended_lot_id AND {a}.location_id = {b}.location_id "
               "AND {a}.license_id = {b}.license_id AND {a}.rrn = {b}.rrn")
_LOC_OUT = ("plant_id, customer_id, lot_id, extended_lot_id, location_id, location_quantity, license_id, rrn, qualifier, "
            "status_flag, last_maintenance_datetime, sourcedbms, cdw_ins_dt, cdw_upd_dt")


def _location_upsert(source_filter: str, newer_only: bool) -> str:
    cond = "s.last_maintenance_datetime > t.last_maintenance_datetime" if newer_only else "s.rrn IS NOT NULL"
    cols = ["location_quantity", "qualifier", "status_flag", "last_maintenance_datetime"]
    upd = ", ".join(f"CASE WHEN {cond} THEN s.{c} ELSE t.{c} END AS {c}" for c in cols)
    return f"""
WITH e AS (SELECT {_LOC_MAP} FROM hsloca_extract {source_filter}),
{'src AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sourcedbms, plant_id, customer_id, lot_id, extended_lot_id, location_id, license_id, rrn ORDER BY last_maintenance_datetime DESC NULLS LAST, dl_file_name DESC, dl_ins_dt DESC) AS rn FROM e WHERE sourcedbms IS NOT NULL AND plant_id IS NOT NULL AND customer_id IS NOT NULL AND lot_id IS NOT NULL AND extended_lot_id IS NOT NULL AND location_id IS NOT NULL AND license_id IS NOT NULL AND rrn IS NOT NULL) WHERE rn = 1 UNION ALL SELECT * FROM e WHERE sourcedbms IS NULL OR plant_id IS NULL OR customer_id IS NULL OR lot_id IS NULL OR extended_lot_id IS NULL OR location_id IS NULL OR license_id IS NULL OR rrn IS NULL)' if newer_only else 'src AS (SELECT * FROM e)'},
t AS (SELECT * FROM fact_location_history)
SELECT t.plant_id, t.customer_id, t.lot_id, t.extended_lot_id, t.location_id,
       CASE WHEN {cond} THEN s.location_quantity ELSE t.location_quantity END AS location_quantity, t.license_id, t.rrn,
       CASE WHEN {cond} THEN s.qualifier ELSE t.qualifier END AS qualifier,
       CASE WHEN {cond} THEN s.status_flag ELSE t.status_flag END AS status_flag,
       CASE WHEN {cond} THEN s.last_maintenance_datetime ELSE t.last_maintenance_datetime END AS last_maintenance_datetime,
       t.sourcedbms, t.cdw_ins_dt, CASE WHEN {cond} THEN TIMESTAMP '{_NOW}' ELSE t.cdw_upd_dt END AS cdw_upd_dt
FROM t LEFT JOIN src s ON {_LOC_KEY_EQ.format(a='s', b='t')}
UNION ALL
SELECT plant_id, customer_id, lot_id, extended_lot_id, location_id, location_quantity, license_id, rrn, qualifier, status_flag,
       last_maintenance_datetime, sourcedbms, TIMESTAMP '{_NOW}', CAST(NULL AS TIMESTAMP)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_LOC_KEY_EQ.format(a='s', b='t')})"""


LOAD_LOCATION_FILE_SQL = _location_upsert(f"WHERE dl_file_name = '{config.DEFAULT_LOCATION_FILE}'", newer_only=False)
APPLY_NEWER_LOCATION_CHANGES_SQL = _location_upsert("", newer_only=True)

INSERT_NEW_LOCATIONS_SQL = """
SELECT dl_file_name, sourcedbms, hlpnt, hlcus, hllot, hlltx, hlloc, hllic, rrn, hlqty, hlmdte, hltime
FROM hsloca_extract e
WHERE NOT EXISTS (SELECT 1 FROM fact_location_history f WHERE f.sourcedbms = e.sourcedbms AND f.plant_id = e.hlpnt
                    AND f.customer_id = e.hlcus AND f.lot_id = e.hllot AND f.extended_lot_id = e.hlltx
                    AND f.location_id = e.hlloc AND f.license_id = e.hllic AND f.rrn = e.rrn)"""

CURRENT_PALLET_LOCATION_SQL = """
SELECT plant_id, customer_id, lot_id, extended_lot_id, license_id, location_id, location_quantity, qualifier, status_flag,
       last_matinenance_date, last_maintenance_time, last_maintenance_datetime, rrn
FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, customer_id, lot_id, extended_lot_id, license_id
                                   ORDER BY last_matinenance_date DESC NULLS LAST, last_maintenance_time DESC NULLS LAST,
                                            rrn DESC) AS rn
      FROM fact_location_history)
WHERE rn = 1"""

QUARANTINE_MISSING_LOCATION_HISTORY_SQL = f"""
SELECT plant_id, customer_id, lot_id, extended_lot_id, location_id, license_id, rrn, sourcedbms, location_quantity,
       last_matinenance_date, last_maintenance_time, last_maintenance_datetime,
       DATE '{config.DEFAULT_REPAIR_TODAY.isoformat()}' AS quarantine_date
FROM fact_location_history f
WHERE f.last_matinenance_date BETWEEN {config.DEFAULT_REPAIR_LO} AND {config.DEFAULT_REPAIR_HI}
  AND NOT EXISTS (SELECT 1 FROM hsloca_extract e WHERE e.sourcedbms = f.sourcedbms AND e.hlpnt = f.plant_id
                    AND e.hlcus = f.customer_id AND e.hllot = f.lot_id AND e.hlltx = f.extended_lot_id
                    AND e.hlloc = f.location_id AND e.hllic = f.license_id AND e.rrn = f.rrn)"""

_KEY_COLS = ["sourcedbms", "plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "license_id", "rrn"]
_KEY_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _KEY_COLS)
_VALUE_COLS = ["location_quantity", "pallet_id", "reference_id", "qualifier", "status_flag", "last_maintenance_time",
               "last_matinenance_date", "last_maintenance_program", "last_maintenance_datetime", "dl_ins_dt", "dl_ins_usr"]
_FACT_ORDER = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "location_quantity", "license_id",
               "pallet_id", "reference_id", "qualifier", "status_flag", "last_maintenance_time", "last_matinenance_date",
               "last_maintenance_program", "last_maintenance_datetime", "rrn", "sourcedbms", "source_system", "dl_ins_dt",
               "dl_ins_usr", "cdw_ins_dt", "cdw_ins_usr", "cdw_upd_dt", "cdw_upd_usr"]


def _cols(alias: str, values_from: str, ins: str, ins_usr: str, upd: str, upd_usr: str) -> str:
    out = []
    for c in _FACT_ORDER:
        if c in _VALUE_COLS:
            out.append(f"{values_from}.{c} AS {c}")
        elif c == "source_system":
            out.append("'WMS' AS source_system")
        elif c == "cdw_ins_dt":
            out.append(f"{ins} AS cdw_ins_dt")
        elif c == "cdw_ins_usr":
            out.append(f"{ins_usr} AS cdw_ins_usr")
        elif c == "cdw_upd_dt":
            out.append(f"{upd} AS cdw_upd_dt")
        elif c == "cdw_upd_usr":
            out.append(f"{upd_usr} AS cdw_upd_usr")
        else:
            out.append(f"{alias}.{c} AS {c}")
    return ", ".join(out)


_EQ = " AND ".join(f"{{a}}.{c} = {{b}}.{c}" for c in _KEY_COLS)

# Every file applied in name order: a key in the fact takes its last file's values; a new key is
# inserted by its first file (as often as it occurs there) and, if later files carry it, holds
# the last file's values with both stamps; records with a NULL key part are inserted as they are.
LOAD_LOCATION_HISTORY_SQL = f"""
WITH e AS (SELECT {_LOC_MAP} FROM hsloca_extract),
keyed AS (SELECT * FROM e WHERE {_KEY_PRESENT}),
info AS (SELECT {", ".join(_KEY_COLS)}, min(dl_file_name) AS first_f, max(dl_file_name) AS last_f,
                count(DISTINCT dl_file_name) AS nfiles FROM keyed GROUP BY {", ".join(_KEY_COLS)}),
last_rows AS (SELECT k.* FROM keyed k JOIN info i ON {_EQ.format(a='k', b='i')} AND k.dl_file_name = i.last_f),
t AS (SELECT * FROM fact_location_history),
kept AS (
  SELECT {", ".join(f"CASE WHEN l.rrn IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" if c in _VALUE_COLS
                    else f"CASE WHEN l.rrn IS NOT NULL THEN TIMESTAMP '{_NOW}' ELSE t.cdw_upd_dt END AS cdw_upd_dt" if c == "cdw_upd_dt"
                    else f"CASE WHEN l.rrn IS NOT NULL THEN 'ADF_USER' ELSE t.cdw_upd_usr END AS cdw_upd_usr" if c == "cdw_upd_usr"
                    else f"CASE WHEN l.rrn IS NOT NULL THEN 'WMS' ELSE t.source_system END AS source_system" if c == "source_system"
                    else f"t.{c} AS {c}" for c in _FACT_ORDER)}
  FROM t LEFT JOIN last_rows l ON {_EQ.format(a='l', b='t')}),
fresh AS (SELECT k.*, i.nfiles FROM keyed k JOIN info i ON {_EQ.format(a='k', b='i')} AND k.dl_file_name = i.first_f
          WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_EQ.format(a='t', b='k')})),
once AS (SELECT {_cols('f', 'f', f"TIMESTAMP '{_NOW}'", "'ADF_USER'", "CAST(NULL AS TIMESTAMP)", "CAST(NULL AS VARCHAR)")}
         FROM fresh f WHERE f.nfiles = 1),
again AS (SELECT {_cols('f', 'l', f"TIMESTAMP '{_NOW}'", "'ADF_USER'", f"TIMESTAMP '{_NOW}'", "'ADF_USER'")}
          FROM fresh f JOIN last_rows l ON {_EQ.format(a='f', b='l')} WHERE f.nfiles > 1),
loose AS (SELECT {_cols('x', 'x', f"TIMESTAMP '{_NOW}'", "'ADF_USER'", "CAST(NULL AS TIMESTAMP)", "CAST(NULL AS VARCHAR)")}
          FROM e x WHERE NOT ({_KEY_PRESENT}))
SELECT * FROM kept UNION ALL SELECT * FROM once UNION ALL SELECT * FROM again UNION ALL SELECT * FROM loose"""

LOAD_LOCATION_HISTORY_STREAM_SQL = f"""
SELECT plant_id, customer_id, lot_id, extended_lot_id, location_id, location_quantity, license_id, rrn,
       last_maintenance_datetime, sourcedbms, cdw_ins_dt, cdw_upd_dt
FROM ({LOAD_LOCATION_HISTORY_SQL})"""
