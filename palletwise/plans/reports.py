"""Reports: the ledger by month, pallet-image match shares, and daily pallet activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise import config
from palletwise.functions.predicates import guarded_pct, trimmed
from palletwise.functions.timecalc import date_literal, interval_minutes, month_abbrev, ntz_literal
from palletwise.operators.aggregates import shares_of_classes
from palletwise.operators.reshape import union_distinct, unpivot_months
from palletwise.sources import tables as tb
from palletwise.sources.sinks import create_table_as, create_view
from palletwise.session import new_work_dir

LEDGER_KEY = ["plant_id", "department", "gl_company", "account_unit", "account", "sub_account", "fiscal_year"]


# Ledger -----------------------------------------------------------------------------------

def ledger_long(ledger: DataFrame) -> DataFrame:
    """One row per ledger row, side and month holding an amount."""
    debit = unpivot_months(ledger, LEDGER_KEY, "debit_amount_", "amount", number_col="month_number")
    credit = unpivot_months(ledger, LEDGER_KEY, "credit_amount_", "amount", number_col="month_number")
    return (debit.withColumn("side", F.lit("DEBIT")).unionByName(credit.withColumn("side", F.lit("CREDIT")))
            .select(*LEDGER_KEY, "side", "month", F.col("month_number").cast("int").alias("month_number"), "amount"))


def expense_by_month(ledger: DataFrame) -> DataFrame:
    """Debit and credit of each ledger key and month side by side.

    Each side is unpivoted and the two are joined on key and month, so a key repeated n times
    gives n x n rows and a NULL key part or a one-sided month gives none.
    """
    debit = unpivot_months(ledger, LEDGER_KEY, "debit_amount_", "expense_debit")
    credit = unpivot_months(ledger, LEDGER_KEY, "credit_amount_", "expense_credit")
    out = debit.join(credit, LEDGER_KEY + ["month"], "inner")
    numbers = F.create_map(*[x for i, m in enumerate(config.MONTHS) for x in (F.lit(m.upper()), F.lit(f"{i + 1:02d}"))])
    label = F.concat(numbers[F.col("month")], F.lit("/01/"), F.col("fiscal_year").cast("string"))
    return out.select(*LEDGER_KEY, "month", label.alias("mmddyyyy"), "expense_debit", "expense_credit")


def plant_labour_expense_share(wages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly wages of each plant beside its debits less credits, and their share of that expense."""
    zero = F.lit(0).cast("decimal(18,2)")
    paid = wages.filter("wage_amount is not null").select(
        F.col("process_level").alias("plant_id"), F.year("person_end_date").alias("year"), F.month("person_end_date").alias("month"),
        F.col("wage_amount").alias("wages"), zero.alias("expense"))
    amount = F.when(F.col("side") == "DEBIT", F.col("amount")).otherwise(-F.col("amount")).cast("decimal(18,2)")
    spent = ledger_long(ledger).select("plant_id", F.col("fiscal_year").alias("year"), F.col("month_number").alias("month"),
                                       zero.alias("wages"), amount.alias("expense"))
    out = paid.unionByName(spent).groupBy("plant_id", "year", "month").agg(F.sum("wages").alias("wages"), F.sum("expense").alias("expense"))
    return out.withColumn("labour_share_pct", guarded_pct(F.col("wages").cast("double"), F.col("expense").cast("double")))


def ledger_unpaired_months(ledger: DataFrame) -> DataFrame:
    """Ledger months the monthly expense view drops, and why."""
    months = [F.struct(F.lit(m.upper()).alias("month"), F.col(f"debit_amount_{m}").alias("expense_debit"),
                       F.col(f"credit_amount_{m}").alias("expense_credit")) for m in config.MONTHS]
    cells = ledger.select(*LEDGER_KEY, F.explode(F.array(*months)).alias("_m")).select(*LEDGER_KEY, "_m.*")
    one_side = F.col("expense_debit").isNull() != F.col("expense_credit").isNull()
    both = F.col("expense_debit").isNotNull() & F.col("expense_credit").isNotNull()
    null_key = F.lit(False)
    for k in LEDGER_KEY:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(one_side, F.lit("one_side")).when(both & null_key, F.lit("null_key"))
    return cells.withColumn("reason", reason).filter(F.col("reason").isNotNull())


# Products ---------------------------------------------------------------------------------

def products_picked_together(lines: DataFrame) -> DataFrame:
    """Pairs of a customer's products that the same pick trip holds, with how much more often than by chance (``lift``).

    A trip is one task; it holds a product once. Only pairs inside a trip are built, and a trip has a few products.
    """
    place, trip = ["plant_id", "customer_id"], ["plant_id", "customer_id", "task_id"]
    held = lines.filter("product_id is not null and quantity > 0").select(*trip, "product_id").distinct()
    named = lambda name: held.withColumnRenamed("product_id", name)
    pairs = (named("product_a").join(named("product_b"), trip).filter("product_a < product_b")
             .groupBy(*place, "product_a", "product_b").agg(F.count(F.lit(1)).alias("trips_together")))
    trips = held.groupBy(*place).agg(F.count_distinct("task_id").alias("_trips"))
    alone = held.groupBy(*place, "product_id").agg(F.count(F.lit(1)).alias("trips"))
    for side in "ab":
        pairs = pairs.join(alone.withColumnsRenamed({"product_id": f"product_{side}", "trips": f"trips_{side}"}), [*place, f"product_{side}"])
    lift = F.col("trips_together").cast("double") * F.col("_trips") / (F.col("trips_a").cast("double") * F.col("trips_b"))
    return pairs.join(trips, place).select(*place, "product_a", "product_b", "trips_together", "trips_a", "trips_b", lift.alias("lift"))


# Pallet images ----------------------------------------------------------------------------

IMAGE_COLUMNS = ["container_id", "lpn", "notes", "process_message", "reviewed", "status", "case_count",
                 "analysis_case_count", "case_count_accepted", "pallet_type", "analysis_pallet_type",
                 "pallet_type_accepted", "layers", "layers_confidence", "cases_per_layer", "cases_per_layer_confidence",
                 "pallet_type_confidence", "top_type", "response_date", "customer", "warehouse", "source_system",
                 "source_dbms", "dl_ins_dt", "dl_ins_usr", "cdw_ins_dt", "cdw_ins_usr", "cdw_upd_dt", "cdw_upd_usr"]


def image_match_shares(images: DataFrame, today: dt.date, since: dt.date = config.IMAGE_SINCE) -> DataFrame:
    """Every analysed image since ``since`` with its group's share of all matches and mismatches.

    Pallet groups are (image, day, analysed pallet type); count groups (image, day, case-count
    verdict). A group's percentage is its row count over the size of its class in the window.
    Both group kinds join back on image and day, so an image with two classes multiplies.
    """
    w = images.filter(F.col("created_date").between(date_literal(since), date_literal(today)))
    group = ["image_id", "created_date"]
    pallet_type = F.col("analysis_pallet_type")
    pallet = shares_of_classes(w, group, "analysis_pallet_type", {
        "case_match_pct": pallet_type == config.IMAGE_MATCH_TYPE,
        "case_mismatch_pct": pallet_type != config.IMAGE_MATCH_TYPE}).drop("analysis_pallet_type")
    verdict = F.col("case_count_accepted")
    counts = shares_of_classes(w, group, "case_count_accepted", {
        "case_count_match_pct": verdict == 1, "case_count_mismatch_pct": verdict == 0}).drop("case_count_accepted")
    out = w.join(pallet, group, "left").join(counts, group, "left")
    return out.select("plant_id", "image_id", "created_date", month_abbrev("created_date").alias("month"),
                      F.year("created_date").alias("year"), "case_match_pct", "case_mismatch_pct",
                      "case_count_match_pct", "case_count_mismatch_pct", *IMAGE_COLUMNS)


# Pallet activity --------------------------------------------------------------------------

ACTIVITY_COLUMNS = ["plant_id", "customer_id", "user", "from_location", "to_location", "pallet_count", "qualifier_type",
                    "actual_quantity", "task_date", "total_hours_cust"]


def report_window(today: dt.date):
    """From midnight a year before ``today`` to midnight of yesterday, inclusive."""
    year_before = F.add_months(date_literal(today), -12).cast("timestamp_ntz")
    return year_before, ntz_literal(dt.datetime.combine(today - dt.timedelta(days=1), dt.time()))


def with_location_rows(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_rows``: how many location rows stand at either end of a task, 1 for a task without any.

    Multiplying a measure by it equals summing it over all pairs of task and location, without building them.
    """
    sizes = locations.groupBy("plant_id", "location").agg(F.count(F.lit(1)).alias("_n"))
    ends = {"to": "to_location", "from": "from_location"}
    for end, column in ends.items():
        tasks = tasks.join(sizes.select("plant_id", F.col("location").alias(column), F.col("_n").alias(f"_{end}")), ["plant_id", column], "left")
    other = F.when(F.col("from_location").eqNullSafe(F.col("to_location")), 0).otherwise(F.coalesce("_from", F.lit(0)))
    return tasks.withColumn("location_rows", F.greatest(F.coalesce("_to", F.lit(0)) + other, F.lit(1))).drop("_to", "_from")


def pallet_activity(tasks: DataFrame, locations: DataFrame, history: DataFrame, today: dt.date,
                    plants: tuple[int, ...] | None = config.REPORT_PLANTS,
                    putaway_plants: tuple[int, ...] | None = (config.PUTAWAY_PLANT,)) -> DataFrame:
    """Daily pallets, quantity and hours per customer, user and movement over the trailing year.

    Two task branches (movement codes with a 0-24 h guard, and any task of an automated mover)
    and the put-away branch from the location history are summed on their own; the three
    are combined as a distinct union. ``None`` for a plant list means every plant.
    """
    lo, hi = report_window(today)
    t = tasks.filter(F.col("lock_datetime").between(lo, hi) & F.coalesce(F.col("customer_id") != 0, F.lit(False)))
    if plants is not None:
        t = t.filter(F.col("plant_id").isin(*plants))
    minutes = interval_minutes("lock_datetime", "quantity_datetime")
    moved = F.col("qualifier_type").isin(*config.PALLET_MOVE_CODES) & minutes.between(0, config.MAX_TASK_MINUTES)
    branches = {"move": F.coalesce(moved, F.lit(False)), "automated": F.col("user").contains(config.SYSTEM_USERS[0])}
    t = t.withColumns({**branches, "minutes": minutes, "task_date": F.to_date("lock_datetime"), "user": trimmed("user")})
    t = with_location_rows(t.filter("move or automated"), locations)
    measures = []
    for name in branches:
        of_branch = lambda value: F.when(F.col(name), value * F.col("location_rows"))
        measures += [F.max(name).alias(name), F.sum(of_branch(F.col("license").isNotNull().cast("long"))).alias(f"{name}_pallets"),
                     F.sum(of_branch(F.col("actual_quantity"))).alias(f"{name}_quantity"),
                     (F.sum(of_branch(F.col("minutes"))) / 60).cast("double").alias(f"{name}_hours")]
    keys = ["plant_id", "customer_id", "user", "from_location", "to_location", "qualifier_type", "task_date"]
    grouped = t.groupBy(*keys).agg(*measures)
    branch = lambda name: grouped.filter(name).select(
        *keys, F.col(f"{name}_pallets").alias("pallet_count"), F.col(f"{name}_quantity").alias("actual_quantity"),
        F.col(f"{name}_hours").alias("total_hours_cust")).select(*ACTIVITY_COLUMNS)

    h = history.filter((F.col("qualifier") == config.PUTAWAY_QUALIFIER)
                       & F.col("last_maintenance_datetime").between(lo, hi))
    if putaway_plants is not None:
        h = h.filter(F.col("plant_id").isin(*putaway_plants))
    putaway = h.groupBy("plant_id", "customer_id", trimmed("last_maintenance_program").alias("user"),
                        F.col("location_id").alias("to_location"),
                        F.to_date("last_maintenance_datetime").alias("task_date")).agg(
        F.count_distinct("license_id").alias("pallet_count"), F.sum("location_quantity").alias("actual_quantity"))
    putaway = putaway.select("plant_id", "customer_id", "user", F.lit(config.PUTAWAY_FROM).alias("from_location"),
                             "to_location", "pallet_count", F.lit(config.PUTAWAY_CODE).alias("qualifier_type"),
                             "actual_quantity", "task_date", F.lit(None).cast("double").alias("total_hours_cust"))
    return union_distinct(branch("move"), branch("automated"), putaway.select(*ACTIVITY_COLUMNS))


def approx_pallet_activity_counts(tasks: DataFrame, today: dt.date, precision: int = 12) -> DataFrame:
    """Per plant and day over the trailing year: exact task count and estimated distinct pallets.

    The estimate is a HyperLogLog++ sketch (relative standard deviation ``rsd``), exact for small
    groups; sketches merge across partitions, so no group's licences are ever collected together.
    """
    lo, hi = report_window(today)
    t = tasks.filter(F.col("lock_datetime").between(lo, hi) & F.coalesce(F.col("customer_id") != 0, F.lit(False))
                     & F.col("qualifier_type").isin(*config.PALLET_MOVE_CODES))
    return t.groupBy("plant_id", F.to_date("lock_datetime").alias("task_date")).agg(
        F.count(F.lit(1)).alias("tasks"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("license", precision)), F.lit(0)).cast("double").alias("approx_pallets"))


# Table-level entry points -----------------------------------------------------------------

def ledger_long_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return ledger_long(tb.read_table(spark, base, tb.LEDGER))


def expense_by_month_from_tables(spark: SparkSession, base: str, view: str = "expense_by_month") -> DataFrame:
    """The monthly expense rows, published as a named view."""
    return create_view(expense_by_month(tb.read_table(spark, base, tb.LEDGER)), view)


def ledger_unpaired_months_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return ledger_unpaired_months(tb.read_table(spark, base, tb.LEDGER))


def plant_labour_expense_share_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return plant_labour_expense_share(tb.read_table(spark, base, tb.WAGES), tb.read_table(spark, base, tb.LEDGER))


def products_picked_together_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return products_picked_together(tb.read_table(spark, base, tb.TASK_DETAILS))


def image_match_shares_from_tables(spark: SparkSession, base: str, today: dt.date = config.DEFAULT_TODAY,
                                   view: str = "image_match_shares") -> DataFrame:
    """Image shares published as a named view, ordered by creation day."""
    shares = image_match_shares(tb.read_table(spark, base, tb.IMAGE_ANALYSIS), today).orderBy("created_date")
    return create_view(shares, view)


def pallet_activity_from_tables(spark: SparkSession, base: str, today: dt.date = config.DEFAULT_TODAY,
                                target: str | None = None) -> DataFrame:
    """The two-plant report, which replaces the snapshot table at ``target`` (a new one by default)."""
    report = pallet_activity(tb.read_table(spark, base, tb.TASKS), tb.read_table(spark, base, tb.LOCATIONS),
                             tb.read_table(spark, base, tb.LOCATION_HISTORY), today)
    return create_table_as(report, target or new_work_dir(spark, "pallet-activity"))


def pallet_activity_all_plants_from_tables(spark: SparkSession, base: str,
                                           today: dt.date = config.DEFAULT_TODAY) -> DataFrame:
    return pallet_activity(tb.read_table(spark, base, tb.TASKS), tb.read_table(spark, base, tb.LOCATIONS),
                           tb.read_table(spark, base, tb.LOCATION_HISTORY), today, plants=None, putaway_plants=None)


def approx_pallet_activity_counts_from_tables(spark: SparkSession, base: str,
                                              today: dt.date = config.DEFAULT_TODAY) -> DataFrame:
    return approx_pallet_activity_counts(tb.read_table(spark, base, tb.TASKS), today)
