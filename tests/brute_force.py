"""Plain-Python replays of the hourly loads, file by file, used to check the one-pass catch-ups."""

from __future__ import annotations

import datetime as dt


def _six(v):
    return None if v is None or v < 0 or v > 999999 else f"{int(v):06d}"


def ship_date(century, packed):
    d = _six(packed)
    if century is None or d is None or not 0 <= century <= 99:
        return None
    try:
        return dt.date(century * 100 + int(d[:2]), int(d[2:4]), int(d[4:]))
    except ValueError:
        return None


def stamp(packed_date, packed_time):
    d, t = _six(packed_date), _six(packed_time)
    if d is None or t is None:
        return None
    try:
        return dt.datetime(2000 + int(d[:2]), int(d[2:4]), int(d[4:]), int(t[:2]), int(t[2:4]), int(t[4:]))
    except ValueError:
        return None


ORDER_FILE_KEY = ["sourcedbms", "hspnt", "hscus", "hstic", "hslot", "hsltx", "hssdt", "rrn"]


def replay_order_history(records: list[dict], now: dt.datetime, actor: str = "ADF_USER") -> list[dict]:
    """Apply each file in name order to an empty fact with a literal upsert."""
    fact: list[dict] = []
    for file in sorted({r["dl_file_name"] for r in records}):
        rows = [r for r in records if r["dl_file_name"] == file]
        counts: dict = {}
        for r in rows:
            k = tuple(r[c] for c in ORDER_FILE_KEY)
            counts[k] = counts.get(k, 0) + 1
        clean = [r for r in rows if None not in (k := tuple(r[c] for c in ORDER_FILE_KEY)) and counts[k] == 1]
        for r in clean:
            sd = ship_date(r["hssce"], r["hssdt"])
            key = (r["sourcedbms"], r["hspnt"], r["hscus"], r["hstic"], r["hslot"], r["hsltx"], sd, r["rrn"])
            values = {"quantity": r["hsqty"], "ship_date": sd, "last_maintenance_datetime": stamp(r["hsmdte"], r["hstime"]),
                      "dl_ins_dt": r["dl_ins_dt"]}
            hits = [f for f in fact if None not in key and f["_key"] == key]
            if hits:
                for f in hits:
                    f.update(values, cdw_upd_dt=now, cdw_upd_usr=actor)
            else:
                fact.append(dict(values, _key=key, cdw_ins_dt=now, cdw_ins_usr=actor, cdw_upd_dt=None, cdw_upd_usr=None))
    return fact


LOCATION_EXTRACT_KEY = ["sourcedbms", "hlpnt", "hlcus", "hllot", "hlltx", "hlloc", "hllic", "rrn"]
LOCATION_FACT_KEY = ["sourcedbms", "plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "license_id", "rrn"]


def replay_location_history(fact_rows: list[dict], records: list[dict], now: dt.datetime,
                            actor: str = "ADF_USER") -> list[dict]:
    """Apply each file in name order to the fact; raises on an ambiguous match like the load."""
    fact = [dict(r, _key=tuple(r[c] for c in LOCATION_FACT_KEY)) for r in fact_rows]
    for file in sorted({r["dl_file_name"] for r in records}):
        rows = [r for r in records if r["dl_file_name"] == file]
        index: dict = {}
        for f in fact:
            if None not in f["_key"]:
                index.setdefault(f["_key"], []).append(f)
        matched_by: dict = {}
        inserts = []
        for r in rows:
            key = tuple(r[c] for c in LOCATION_EXTRACT_KEY)
            targets = index.get(key, []) if None not in key else []
            if not targets:
                inserts.append((key, r))
                continue
            if key in matched_by:
                raise ValueError("ambiguous merge")
            matched_by[key] = r
            for f in targets:
                f.update(location_quantity=r["hlqty"], qualifier=r["hltql"], status_flag=r["hlsts"],
                         last_maintenance_datetime=stamp(r["hlmdte"], r["hltime"]), dl_ins_dt=r["dl_ins_dt"],
                         cdw_upd_dt=now, cdw_upd_usr=actor)
        for key, r in inserts:
            fact.append({"_key": key, "location_quantity": r["hlqty"], "qualifier": r["hltql"], "status_flag": r["hlsts"],
                         "last_maintenance_datetime": stamp(r["hlmdte"], r["hltime"]), "dl_ins_dt": r["dl_ins_dt"],
                         "cdw_ins_dt": now, "cdw_ins_usr": actor, "cdw_upd_dt": None, "cdw_upd_usr": None})
    return fact
