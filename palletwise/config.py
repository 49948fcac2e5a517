"""Business constants and default run parameters.

The code lists and labels below are the values the warehouse's costing and loading rules are
defined with; jobs take them as arguments where a caller may want others.
"""

from __future__ import annotations

import datetime as dt

# Logins of automated movers; their tasks are never costed as labour.
SYSTEM_USERS = ("AUTOLOC", "System")

# Longest task interval the costing accepts, in minutes (24 hours).
MAX_TASK_MINUTES = 1440

# Break codes: breaks and lunch.
BREAK_CODES = ("BR", "LU")

# Task codes whose intervals can contain a break: pick, replenishment out, pallet lift.
CONTAINER_CODES = ("BP", "RO", "PL")

# Codes left out of total labour hours.
NON_LABOUR_CODES = ("RO", "PA", "RA")

# Case-picking task codes.
CASE_PICK_CODES = ("BP", "PL", "LP", "BA", "OP", "PT", "RP")

# Pick code, special-process code, and the location qualifier of a blast freezer.
PICK_CODE = "BP"
SPECIAL_PROCESS_CODE = "SP"
BLAST_FREEZER = "BL"

# Longest time without a task inside a shift, in minutes.
SHIFT_GAP = 240

# Handling guideline that marks customers whose pallets are picked double-stacked.
DOUBLE_STACK_GUIDELINE = "RF051D"

# Actors stamped into audit columns by the hourly loads and by the repairs.
LOAD_ACTOR = "ADF_USER"
REPAIR_ACTOR = "ADF_FIX"

# Source-system label of the first warehouse system.
SOURCE_SYSTEM = "WMS"

# Clock zones: the loading session runs on Pacific time, audit stamps are Eastern.
SESSION_ZONE = "America/Los_Angeles"
STAMP_ZONE = "America/New_York"

# Pallet-activity report: movement codes, plants, and the put-away history branch.
PALLET_MOVE_CODES = ("BK", "PL", "LP")
REPORT_PLANTS = (130, 145)
PUTAWAY_PLANT = 145
PUTAWAY_QUALIFIER = "01"
PUTAWAY_CODE = "PW"
PUTAWAY_FROM = "Blank"

# Image-analysis report: first day of the analysed period, and the matching pallet class.
IMAGE_SINCE = dt.date(2022, 8, 28)
IMAGE_MATCH_TYPE = "WHITE"

# Month abbreviations used by the ledger columns and labels, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Default run parameters of the packaged jobs.
DEFAULT_YEAR = 2024
DEFAULT_MONTH = 1
DEFAULT_TODAY = dt.date(2025, 1, 1)
DEFAULT_NOW = dt.datetime(2025, 1, 1, 6, 0, 0)
DEFAULT_NOW_PACIFIC = dt.datetime(2024, 12, 31, 22, 15, 0)
DEFAULT_ORDER_FILE = "HSDETL_20241230_120000.parquet"
DEFAULT_LOCATION_FILE = "HSLOCA_20241230_120000.parquet"
DEFAULT_FORECAST_DAY = dt.date(2024, 12, 1)
# Inclusive packed maintenance-date window of the location repair, and its run date.
DEFAULT_REPAIR_LO = 241228
DEFAULT_REPAIR_HI = 241229
DEFAULT_REPAIR_TODAY = dt.date(2024, 12, 31)
