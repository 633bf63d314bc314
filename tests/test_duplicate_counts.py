"""Tests that duplicate counts are exact and task size stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from wayrank import settings
from wayrank.operators.profiling import count_rows_per_key, count_duplicates


@pytest.mark.parametrize("rows", [4_000, 16_000])
def test_keys_per_task_stay_bounded_as_input_grows(spark, configure, rows):
    configure({settings.MAX_TASK_ROWS.key: 500, settings.MAX_GROUP_ROWS.key: 100})
    counts_df = count_rows_per_key(spark.range(0, rows, 1, 1))
    partition_sizes = [
        size
        for _, size in counts_df.groupBy(F.spark_partition_id())
        .agg(F.sum("_copies"))
        .collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) < 1_000


def test_count_duplicates_handles_hot_keys_nulls_nans_and_signed_zeros(
    spark, tight_limits
):
    edge_case_rows = [
        ("a", value) for value in (None, None, float("nan"), float("nan"), 0.0, -0.0)
    ]
    rows = [
        *edge_case_rows,
        *[(None, 1.0)] * 200,
        *(("b", float(n)) for n in range(50)),
    ]
    assert count_duplicates(
        spark.createDataFrame(rows, "name string, x double")
    ).first() == (256, 54, 202, 4)
