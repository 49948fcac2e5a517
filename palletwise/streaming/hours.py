"""Monthly labour hours kept current while task rows keep arriving, late rows included.

Each micro-batch of task rows is first stored under its batch id, partitioned by the month of its start; a
repeated batch overwrites its own rows, so no row counts twice. Then the hours of the people whose hours
the batch can change are computed again from all their stored rows, and replace their old rows in the
hours table. So neither the order of arrival nor the split into batches matters, and a batch costs as much as the
months of the people in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from palletwise import config
from palletwise.functions.predicates import trimmed
from palletwise.plans.customer import customer_hours
from palletwise.plans.employee import OUT_KEY, double_stack_tasks_employee, employee_total_hours
from palletwise.plans.tasks import USER_KEY, with_period
from palletwise.sources.sinks import truncate_and_load
from palletwise.sources.tables import Warehouse, read_or_empty

HOURS_SCHEMA = "plant_id long, user string, total_hours_emp double, year int, month int"
CUSTOMER_HOURS_SCHEMA = ("plant_id long, customer_id long, user string, total_hours_cust double, case_pick_hours_cust double, "
                         "handling_hours_cust double, year int, month int")


def _people(tasks: DataFrame) -> DataFrame:
    return with_period(tasks).select("plant_id", trimmed("user").alias("user"), "year", "month").distinct()


def _of_people(tasks: DataFrame, people: DataFrame) -> DataFrame:
    """All task rows of the given people and months, in the columns of ``tasks``."""
    keyed = with_period(tasks.withColumn("_user", F.col("user"))).withColumn("user", trimmed("user"))
    return keyed.join(people, USER_KEY, "left_semi").withColumn("user", F.col("_user")).select(*tasks.columns)


class MonthlyHours:
    """How one table of monthly hours follows from task rows."""

    schema = HOURS_SCHEMA

    def affected(self, new: DataFrame, stored: DataFrame) -> DataFrame:
        """The people and months whose hours the new rows can change."""
        return _people(new)

    def hours(self, own: DataFrame, stored: DataFrame) -> DataFrame:
        """The hours of people from their own task rows; ``stored`` has all rows of the same months of any year."""
        return employee_total_hours(own).select(*OUT_KEY, "total_hours_emp")


class MonthlyCustomerHours(MonthlyHours):
    """Hours per customer. A pick row can turn its task into a double stack for whoever worked on that task."""

    schema = CUSTOMER_HOURS_SCHEMA

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def affected(self, new: DataFrame, stored: DataFrame) -> DataFrame:
        picks = with_period(new.filter(F.col("qualifier_type") == config.PICK_CODE)).select("task_id", "month").distinct()
        same_task = with_period(stored).join(picks, ["task_id", "month"], "left_semi").select(*stored.columns)
        return _people(new).unionByName(_people(same_task)).distinct()

    def hours(self, own: DataFrame, stored: DataFrame) -> DataFrame:
        wh = self.warehouse
        tasks = own.select("task_id").distinct()
        lines = wh.details.join(tasks, "task_id", "left_semi").select(*wh.details.columns)
        same_task = stored.join(tasks, "task_id", "left_semi").select(*stored.columns)
        double_stack = double_stack_tasks_employee(same_task, lines, wh.products, wh.profiles)
        return customer_hours(own, lines, wh.products, wh.profiles, wh.locations, double_stack_employee=double_stack).all_hours


def monthly_hours_stream(spark: SparkSession, kind: MonthlyHours, landing: str, schema: StructType, root: str,
                         files_per_batch: int = 1, until_done: bool = True) -> StreamingQuery:
    """Start (or resume) the stream of task files landing in ``landing``, oldest first; all its tables lie under ``root``."""
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        month = {"_year": F.year("lock_datetime"), "_month": F.month("lock_datetime")}
        batch.withColumns(month).write.mode("overwrite").partitionBy("_year", "_month").parquet(f"{root}/tasks/batch={batch_id}")
        new = spark.read.schema(schema).parquet(f"{root}/tasks/batch={batch_id}")
        months = [r[0] for r in new.select(F.month("lock_datetime")).distinct().collect()]  # twelve at most
        stored = spark.read.parquet(f"{root}/tasks").filter(F.col("_month").isin(months)).select(*schema.names)
        people = truncate_and_load(kind.affected(new, stored), f"{root}/affected")
        hours = kind.hours(_of_people(stored, people), stored)
        before = read_or_empty(spark, f"{root}/hours", kind.schema).join(people.select("year", "month").distinct(), ["year", "month"], "left_semi")
        kept = before.join(people, USER_KEY, "left_anti")
        (kept.unionByName(hours).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(f"{root}/hours"))

    files = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
             .parquet(landing))
    writer = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")).start()


def read_hours(spark: SparkSession, kind: MonthlyHours, root: str) -> DataFrame:
    """The current hours of all months."""
    hours = read_or_empty(spark, f"{root}/hours", kind.schema)
    keys = [c for c in ("plant_id", "customer_id", "user", "month", "year") if c in hours.columns]
    return hours.select(*keys, *[c for c in hours.columns if c not in keys])
