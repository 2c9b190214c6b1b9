"""Test that profiling a delivery reads at most one column per task."""

import re

from earshot.quality.profile import profile_delivery
from tests.test_plans import get_executed_plan


def test_profile_scans_each_column_separately(spark, awkward, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or original_collect(df),
    )
    profile_df = profile_delivery(spark, awkward)
    scanned_columns = [
        ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)) for plan in plans
    ]
    assert [len(columns.split(",")) for columns in scanned_columns if columns] == [
        1
    ] * profile_df.count()
