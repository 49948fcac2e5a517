"""DuckDB statements of what the stock repairs return with their default arguments (test oracles)."""

from __future__ import annotations

from palletwise import config
from palletwise.plans.repairs import INVENTORY, LOCATIONS, LOT, StockRepair

_TODAY = f"DATE '{config.DEFAULT_NOW.date()}'"


def _stamp(date: str, time: str) -> str:
    """A packed maintenance date and time of this century, NULL where it is none."""
    digits = lambda c: f"CASE WHEN {c} BETWEEN 0 AND 999999 THEN lpad(CAST({c} AS VARCHAR), 6, '0') END"
    return f"try_strptime({digits(date)} || {digits(time)}, '%y%m%d%H%M%S')"


def repaired_stock(repair: StockRepair, measure: str) -> str:
    """A query of the repaired fact's lots and ``measure``, row by row."""
    names = repair.names | {"sourcedbms": "sourcedbms"}
    equal = " AND ".join(f"f.{k} = s.{names[k]}" for k in repair.keys)
    fields = ", ".join(names[k] for k in repair.keys)
    date, time = names["last_maintenance_date"], names["last_maintenance_time"]
    if repair.clean == "unique":
        present = " AND ".join(f"{names[k]} IS NOT NULL" for k in repair.keys)
        clean = f"SELECT * FROM {repair.snapshot} WHERE {present} QUALIFY count(*) OVER (PARTITION BY {fields}) = 1"
    else:
        clean = (f"SELECT * FROM {repair.snapshot} QUALIFY row_number() OVER (PARTITION BY {fields} "
                 f"ORDER BY {date} DESC NULLS LAST, {time} DESC NULLS LAST) = 1")
    newer = "s.stamp > f.last_maintenance_datetime" if repair.newer else "true"
    return f"""
        WITH kept AS (
            SELECT * FROM {repair.fact} f
            WHERE NOT coalesce(last_maintenance_date BETWEEN {config.DEFAULT_REPAIR_LO} AND {config.DEFAULT_REPAIR_HI}, false)
               OR EXISTS (SELECT 1 FROM {repair.snapshot} s WHERE {equal})
               OR ({" OR ".join(f"f.{k} IS NULL" for k in repair.keys)})),
        source AS (SELECT * FROM (SELECT *, {_stamp(date, time)} AS stamp FROM ({clean})) WHERE CAST(stamp AS DATE) < {_TODAY})
        SELECT {", ".join(f"f.{k}" for k in LOT)}, CASE WHEN s.rrn IS NOT NULL AND {newer} THEN s.{names[measure]} ELSE f.{measure} END AS cases
        FROM kept f LEFT JOIN source s ON {equal}
        UNION ALL
        SELECT {", ".join(f"s.{names[k]}" for k in LOT)}, s.{names[measure]} FROM source s WHERE NOT EXISTS (SELECT 1 FROM kept f WHERE {equal})"""


NIGHTLY_STOCK_REPAIR_SQL = f"""
    SELECT {", ".join(LOT)}, CAST(sum(a) AS BIGINT) AS on_locations, CAST(sum(b) AS BIGINT) AS on_hand, CAST(sum(a) - sum(b) AS BIGINT) AS difference
    FROM (SELECT {", ".join(LOT)}, coalesce(cases, 0) AS a, 0 AS b FROM ({repaired_stock(LOCATIONS, "location_quantity")})
          UNION ALL SELECT {", ".join(LOT)}, 0, coalesce(cases, 0) FROM ({repaired_stock(INVENTORY, "quantity_on_hand")}))
    GROUP BY ALL HAVING sum(a) <> sum(b)"""

EXPIRING_PALLETS_SQL = f"""
    SELECT f.plant_id, f.location_id, f.license_id, f.customer_id, f.lot_id, f.lot_extended_id, f.location_quantity, e.day AS expiration_date,
           CAST(e.day - DATE '{config.DEFAULT_TODAY}' AS INTEGER) AS days_left
    FROM fact_location f
    JOIN (SELECT {", ".join(LOT)}, min(expiration_date) AS day FROM fact_inventory_details WHERE quantity_on_hand > 0 GROUP BY ALL) e
      USING ({", ".join(LOT)})
    WHERE f.location_quantity > 0 AND e.day <= DATE '{config.DEFAULT_TODAY}'"""
