"""Reading the warehouse's Parquet tables by name under a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Table names of the warehouse data set.
TASKS = "fact_task_history"
TASK_DETAILS = "fact_task_history_details"
LOCATIONS = "dim_location_master"
PRODUCTS = "dim_product_master"
CUSTOMER_PROFILES = "dim_customer_profile"
RF_USERS = "dim_rf_user"
WAGES = "hr_dim_wages"
LOCATION_HISTORY = "fact_location_history"
LOCATION_EXTRACT = "hsloca_extract"
ORDER_EXTRACT = "hsdetl_extract"
LEDGER = "lawson_fact_expense"
IMAGE_ANALYSIS = "sv_fact_image_analysis_task"
CURRENT_LOCATIONS = "fact_location"
CURRENT_LOCATION_SNAPSHOT = "locate_extract"
INVENTORY = "fact_inventory_details"
INVENTORY_SNAPSHOT = "indetl_extract"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(base, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # any other error must not look like an empty table
            return spark.createDataFrame([], schema)
        raise


class Warehouse:
    """The named tables under one base folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def tasks(self) -> DataFrame:
        return self[TASKS]

    @property
    def details(self) -> DataFrame:
        return self[TASK_DETAILS]

    @property
    def locations(self) -> DataFrame:
        return self[LOCATIONS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def profiles(self) -> DataFrame:
        return self[CUSTOMER_PROFILES]

    @property
    def rf_users(self) -> DataFrame:
        return self[RF_USERS]

    @property
    def wages(self) -> DataFrame:
        return self[WAGES]
