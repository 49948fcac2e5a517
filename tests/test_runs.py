"""Monthly runs replace only their own period, rerun to the same tables, and feed the customer run."""

from collections import Counter

from compare import data_dir
from palletwise.plans import runs


def _rows(spark, path):
    return Counter(map(tuple, spark.read.parquet(path).collect()))


def test_monthly_runs_replace_only_their_period(spark, tmp_path):
    base, root = data_dir("sf0.001"), str(tmp_path / "costing")
    runs.wms_employee_costing_month(spark, base, 2024, 1, root=root)
    january = {t: _rows(spark, f"{root}/{t}/year=2024/month=1") for t in runs.EMPLOYEE_TABLES}
    runs.wms_employee_costing_month(spark, base, 2024, 2, root=root)
    february = {t: _rows(spark, f"{root}/{t}/year=2024/month=2") for t in runs.EMPLOYEE_TABLES}
    runs.wms_employee_costing_month(spark, base, 2024, 1, root=root)
    for t in runs.EMPLOYEE_TABLES:
        assert _rows(spark, f"{root}/{t}/year=2024/month=1") == january[t]
        assert _rows(spark, f"{root}/{t}/year=2024/month=2") == february[t]
    assert sum(january["total_hours"].values()) > 0
    split = runs.wms_customer_costing_month(spark, base, 2024, 1, root=root)
    assert split.count() == sum(_rows(spark, f"{root}/customer_wages/year=2024/month=1").values())
