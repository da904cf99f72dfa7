"""Test load balancing of weighted groups across tasks."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillhouse.llm.dealing import group_by_udf_batch, assign_udf_batches
from tillhouse.operators.frames import create_dataframe

ROWS = "kind int, name int, weight bigint"


def test_groups_are_not_split_and_heavy_groups_go_to_separate_tasks(
    spark, as_on_a_cluster
):
    heavy_rows = [(0, name, 10) for name in range(6)] * 10
    light_rows = [(1, name, 1) for name in range(100)]
    batched_df = assign_udf_batches(
        create_dataframe(spark, ROWS, heavy_rows + light_rows),
        ["kind", "name"],
        F.col("weight"),
        1000,
    )
    counts_df = (
        group_by_udf_batch(batched_df, "kind", "name")
        .count()
        .withColumn("task", F.spark_partition_id())
    )
    results = counts_df.collect()
    assert sorted(row["count"] for row in results) == [1] * 100 + [10] * 6
    assert set(Counter(row.task for row in results if row.kind == 0).values()) == {1}
    assert "hashpartitioning(call" not in get_physical_plan(counts_df)


def test_batch_weight_is_bounded_regardless_of_task_count_and_empty_input_has_no_batches(
    spark,
):
    df = create_dataframe(spark, ROWS, [(0, name, 1) for name in range(200)])
    assert Counter(
        row.call
        for row in assign_udf_batches(df, ["name"], F.col("weight"), 5).collect()
    ) == dict.fromkeys(range(40), 5)
    assert assign_udf_batches(
        create_dataframe(spark, ROWS), ["name"], F.col("weight"), 5
    ).isEmpty()
