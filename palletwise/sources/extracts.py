"""Staging of hourly extract files and their mapping onto the fact tables.

An extract table holds the records of many files, told apart by ``dl_file_name``. Staging one
file reads its fields by name (Catalyst pushes the file-name filter into the Parquet scan), pads
missing and change-capture fields with NULL and stamps the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.timecalc import convert_clock, decode_packed_date, decode_packed_timestamp
from palletwise.sources.tables import table_path

# Fields of the two hourly extracts and their types.
ORDER_FIELDS = {"hspnt": "bigint", "hscus": "bigint", "hstic": "bigint", "hslot": "string", "hsltx": "string", "hsqty": "bigint",
                "hsdif": "string", "hssce": "int", "hssdt": "int", "hsflg": "string", "hstwt": "string", "hssts": "string",
                "hstime": "int", "hsmdte": "int", "hsmpgm": "string"}
LOCATION_FIELDS = {"hlpnt": "bigint", "hlcus": "bigint", "hllot": "string", "hlltx": "string", "hlloc": "string", "hlqty": "bigint",
                   "hllic": "string", "hlpid": "string", "hlref": "string", "hltql": "string", "hlsts": "string", "hltime": "int",
                   "hlmdte": "int", "hlmpgm": "string"}
# Fields that every extract file carries besides its own.
COMMON_FIELDS = {"sourcedbms": "string", "rrn": "bigint", "dl_ins_dt": "timestamp_ntz", "dl_ins_usr": "string"}
FILE_FIELD = {"dl_file_name": "string"}

# Repeated-key test of the order load: the packed ship date, not the decoded one.
ORDER_FILE_KEY = ["sourcedbms", "hspnt", "hscus", "hstic", "hslot", "hsltx", "hssdt", "rrn"]
# Merge key of the order-history fact (decoded ship date).
ORDER_KEY = ["sourcedbms", "plant_id", "customer_id", "ticket_id", "lot_id", "lot_extended_id", "ship_date", "rrn"]
# Merge key of the location-history fact.
LOCATION_KEY = ["sourcedbms", "plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "license_id", "rrn"]

ORDER_FACT_COLUMNS = ["plant_id", "customer_id", "ticket_id", "lot_id", "lot_extended_id", "quantity", "difference_flag",
                      "ship_century", "ship_date_numeric", "ship_date", "indicator_flag", "take_weight_flag",
                      "status_flag", "last_maintenance_time", "last_maintenance_date", "last_maintenance_program",
                      "last_maintenance_datetime", "rrn", "sourcedbms", "source_system", "dl_ins_dt", "dl_ins_usr",
                      "cdw_ins_dt", "cdw_ins_usr", "cdw_upd_dt", "cdw_upd_usr"]
LOCATION_FACT_COLUMNS = ["plant_id", "customer_id", "lot_id", "extended_lot_id", "location_id", "location_quantity",
                         "license_id", "pallet_id", "reference_id", "qualifier", "status_flag", "last_maintenance_time",
                         "last_matinenance_date", "last_maintenance_program", "last_maintenance_datetime", "rrn",
                         "sourcedbms", "source_system", "dl_ins_dt", "dl_ins_usr", "cdw_ins_dt", "cdw_ins_usr",
                         "cdw_upd_dt", "cdw_upd_usr"]

# Fields of the full stock snapshots, by the fact column that each fills.
CURRENT_LOCATION_MAP = {
    "plant_id": "lopnt", "customer_id": "locus", "lot_id": "lolot", "lot_extended_id": "loltx", "license_id": "lolic",
    "location_id": "loloc", "location_quantity": "loqty", "pallet_id": "lopid", "location_type": "lotyp", "status_flag": "losts",
    "last_maintenance_time": "lotime", "last_maintenance_date": "lomdte", "last_maintenance_program": "lompgm"}
INVENTORY_MAP = {
    "plant_id": "inpnt", "customer_id": "incus", "lot_id": "inlot", "lot_extended_id": "inltx", "receipt_id": "inrec",
    "group_id": "ingrp", "commodity_id": "incom", "product_id": "inprd", "brand_id": "inbcd", "received_method_id": "inhwr",
    "warehouse_stored_method_id": "inhsw", "stored_method_id": "inhws", "storage_cost_rate": "insrt", "handled_method_id": "inhwh",
    "handling_cost_rate": "inhrt", "recurring_cost_method_id": "inhrr", "recurring_cost_rate": "inrrt", "transfer_flag": "intis",
    "reserved_quantity": "inrsv", "hold_code": "inhld", "bill_to_id": "inbto", "expiration_century": "incen",
    "expiration_date_numeric": "indte", "pull_sequence_id": "inpfx", "pull_sequence": "inpsq", "code_date": "incdt",
    "take_weight_flag": "intwt", "received_century": "inrce", "received_date_numeric": "inrdt", "received_temperature": "intmp",
    "exit_blast_freeze_temperature": "inobt", "pallet_factor": "inpfa", "billing_pallet_factor": "inbpf",
    "quantity_originally_received": "inorg", "quantity_on_hand": "inonh", "quantity_on_order": "inono", "open_inventory_flag": "inopn",
    "net_weight": "innwt", "tare": "intar", "cube": "incub", "unit_weight": "inuwt", "version_number": "inver", "status_flag": "insts",
    "last_maintenance_time": "intime", "last_maintenance_date": "inmdte", "last_maintenance_program": "inmpgm"}


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def read_extract(spark: SparkSession, base: str, name: str, fields: dict[str, str]) -> DataFrame:
    """Extract files by field name: a field that a file lacks reads as NULL, and fields not listed are ignored."""
    wanted = fields | COMMON_FIELDS | FILE_FIELD
    return spark.read.schema(", ".join(f"{field} {kind}" for field, kind in wanted.items())).parquet(table_path(base, name))


def staged_files(extract: DataFrame, fields: dict[str, str], files: Sequence[str]) -> DataFrame:
    """The records of the named files with the expected fields, NULL where the extract has no such field."""
    wanted = fields | COMMON_FIELDS | FILE_FIELD
    return extract.filter(F.col("dl_file_name").isin(*files)).select(
        *[F.col(field) if field in extract.columns else _null(kind).alias(field) for field, kind in wanted.items()])


def _stage(extract: DataFrame, fields: dict[str, str], file: str, now_pacific: dt.datetime, actor: str) -> DataFrame:
    return staged_files(extract, fields, [file]).select(
        *fields, "sourcedbms", F.col("rrn").alias("dtl__capxrrn"), "dl_ins_dt", "dl_ins_usr",
        _null("timestamp_ntz").alias("cdc_ins_dt"), _null("timestamp_ntz").alias("cdc_upd_dt"),
        convert_clock(now_pacific).alias("cdw_ins_dt"), F.lit(actor).alias("cdw_ins_usr"),
        _null("timestamp_ntz").alias("cdw_upd_dt"), _null("string").alias("cdw_upd_usr"),
        F.lit(config.SOURCE_SYSTEM).alias("source_system"))


def stage_order_extract(extract: DataFrame, file: str, now_pacific: dt.datetime,
                        actor: str = config.LOAD_ACTOR) -> DataFrame:
    """The rows of one order-history extract file in staging shape, stamped at ``now_pacific`` shown in New York time."""
    return _stage(extract, ORDER_FIELDS, file, now_pacific, actor)


def stage_location_extract(extract: DataFrame, file: str, now_pacific: dt.datetime,
                           actor: str = config.LOAD_ACTOR) -> DataFrame:
    """The rows of one location-history extract file in staging shape."""
    return _stage(extract, LOCATION_FIELDS, file, now_pacific, actor)


def order_rows_to_fact(rows: DataFrame, keep_file: bool = False) -> DataFrame:
    """Extract records as order-history fact rows, dates decoded; audit stamps left NULL."""
    extra = ["dl_file_name"] if keep_file else []
    return rows.select(
        F.col("hspnt").alias("plant_id"), F.col("hscus").alias("customer_id"), F.col("hstic").alias("ticket_id"),
        F.col("hslot").alias("lot_id"), F.col("hsltx").alias("lot_extended_id"), F.col("hsqty").alias("quantity"),
        F.col("hsdif").alias("difference_flag"), F.col("hssce").alias("ship_century"),
        F.col("hssdt").alias("ship_date_numeric"), decode_packed_date("hssce", "hssdt").alias("ship_date"),
        F.col("hsflg").alias("indicator_flag"), F.col("hstwt").alias("take_weight_flag"),
        F.col("hssts").alias("status_flag"), F.col("hstime").alias("last_maintenance_time"),
        F.col("hsmdte").alias("last_maintenance_date"), F.col("hsmpgm").alias("last_maintenance_program"),
        decode_packed_timestamp("hsmdte", "hstime").alias("last_maintenance_datetime"), "rrn", "sourcedbms",
        F.lit(config.SOURCE_SYSTEM).alias("source_system"), "dl_ins_dt", "dl_ins_usr",
        _null("timestamp_ntz").alias("cdw_ins_dt"), _null("string").alias("cdw_ins_usr"),
        _null("timestamp_ntz").alias("cdw_upd_dt"), _null("string").alias("cdw_upd_usr"), *extra)


def location_rows_to_fact(rows: DataFrame, keep_file: bool = False) -> DataFrame:
    """Extract records as location-history fact rows, maintenance time decoded; audit stamps NULL."""
    extra = ["dl_file_name"] if keep_file else []
    return rows.select(
        F.col("hlpnt").alias("plant_id"), F.col("hlcus").alias("customer_id"), F.col("hllot").alias("lot_id"),
        F.col("hlltx").alias("extended_lot_id"), F.col("hlloc").alias("location_id"),
        F.col("hlqty").alias("location_quantity"), F.col("hllic").alias("license_id"),
        F.col("hlpid").alias("pallet_id"), F.col("hlref").alias("reference_id"), F.col("hltql").alias("qualifier"),
        F.col("hlsts").alias("status_flag"), F.col("hltime").alias("last_maintenance_time"),
        F.col("hlmdte").alias("last_matinenance_date"), F.col("hlmpgm").alias("last_maintenance_program"),
        decode_packed_timestamp("hlmdte", "hltime").alias("last_maintenance_datetime"), "rrn", "sourcedbms",
        F.lit(config.SOURCE_SYSTEM).alias("source_system"), "dl_ins_dt", "dl_ins_usr",
        _null("timestamp_ntz").alias("cdw_ins_dt"), _null("string").alias("cdw_ins_usr"),
        _null("timestamp_ntz").alias("cdw_upd_dt"), _null("string").alias("cdw_upd_usr"), *extra)


def snapshot_rows_to_fact(snapshot: DataFrame, fact: DataFrame, names: dict[str, str]) -> DataFrame:
    """Snapshot records in the columns and types of ``fact``, packed dates decoded.

    ``names`` gives the field behind each fact column. Columns without one, the audit stamps among them, are NULL,
    as is a field that the snapshot lacks.
    """
    decoded = {"last_maintenance_datetime": decode_packed_timestamp(names["last_maintenance_date"], names["last_maintenance_time"]),
               "source_system": F.lit(config.SOURCE_SYSTEM), "sourcedbms": F.col("sourcedbms"), "dl_ins_dt": F.col("dl_ins_dt"),
               "dl_ins_usr": F.col("dl_ins_usr")}
    for kind in ("expiration", "received"):
        if f"{kind}_century" in names:
            decoded[f"{kind}_date"] = decode_packed_date(names[f"{kind}_century"], names[f"{kind}_date_numeric"])
    value = lambda column: F.col(names[column]) if names.get(column) in snapshot.columns else F.lit(None)
    return snapshot.select(*[decoded.get(f.name, value(f.name)).cast(f.dataType).alias(f.name) for f in fact.schema])


def packed_date_decode_failures(order_extract: DataFrame, location_extract: DataFrame) -> DataFrame:
    """One row per extract record and packed field that does not decode."""
    ship = order_extract.filter(decode_packed_date("hssce", "hssdt").isNull()).select(
        F.lit("hsdetl_extract").alias("source"), "dl_file_name", "rrn", F.lit("ship_date").alias("field"),
        F.col("hssdt").alias("packed_date"), _null("int").alias("packed_time"))
    order_ts = order_extract.filter(decode_packed_timestamp("hsmdte", "hstime").isNull()).select(
        F.lit("hsdetl_extract").alias("source"), "dl_file_name", "rrn", F.lit("last_maintenance_datetime").alias("field"),
        F.col("hsmdte").alias("packed_date"), F.col("hstime").alias("packed_time"))
    loc_ts = location_extract.filter(decode_packed_timestamp("hlmdte", "hltime").isNull()).select(
        F.lit("hsloca_extract").alias("source"), "dl_file_name", "rrn", F.lit("last_maintenance_datetime").alias("field"),
        F.col("hlmdte").alias("packed_date"), F.col("hltime").alias("packed_time"))
    return ship.unionByName(order_ts).unionByName(loc_ts)
