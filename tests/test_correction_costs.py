"""Shuffle cost of a correction load, and counting of conflicting records per key."""

import pytest

from tests.support import LOAD_TIME, to_multiset, day, settings, create_table_df
from tests.test_load_costs import measured
from tests.test_loading import NOON
from tillhouse.operators.admission import count_variants
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.plans.corrections import correct_transactions
from tillhouse.schema import TRANS_FEED, TRANS_TYPES, TRANSACTIONS
from tillhouse.sources.ledger import BatchCounts
from tillhouse.sources.scratch import materialize


def payments(spark, start: int, end: int, amount: float):
    literals = [
        "1L",
        "7L",
        f"TIMESTAMP_NTZ '{NOON}'",
        "1L",
        "1L",
        f"{amount}D",
        "BIGINT(NULL)",
        f"DATE '{day(1)}'",
    ]
    return (
        spark.range(start, end)
        .selectExpr("md5(string(id))", *literals)
        .toDF(*TRANS_FEED.staged.columns)
    )


def test_correction_load_shuffles_rows_three_times(spark, lake, tmp_path):
    conform_to_schema(
        payments(spark, 0, 100, 1.0).drop("batch_date"), TRANSACTIONS, LOAD_TIME
    ).write.parquet(f"{tmp_path}/old")
    with lake.warehouse.change() as txn:
        txn.append(TRANS_TYPES, create_table_df(spark, TRANS_TYPES, [(1, "purchase")]))
        txn.attach(TRANSACTIONS, [f"{tmp_path}/old"])
    batch_df = materialize(payments(spark, 50, 50_050, 2.0))
    with measured(spark) as single_shuffle_metrics:
        batch_df.repartition("transid").write.format("noop").mode("append").save()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as load_metrics:
        assert correct_transactions(lake, batch_df, LOAD_TIME) == {
            day(1): BatchCounts(50_000, 50_000, 50_000)
        }
    assert 0 < load_metrics["shuffled"] < 4 * single_shuffle_metrics["shuffled"]
    assert to_multiset(
        lake.table(TRANSACTIONS).groupBy("amount").count()
    ) == to_multiset([(1, 50), (2, 50_000)])


@pytest.mark.parametrize("hot_from", ["3", "1000"])
def test_counts_variants_per_key_and_batch_with_and_without_hot_keys(spark, hot_from):
    expected = [
        ("busy", 1, day(1), 5, 2),
        ("busy", None, day(1), 2, 2),
        ("busy", 1, day(2), 1, 1),
        ("copied", 1, day(1), 9, 1),
        ("rival", 1, day(1), 1, 2),
        ("rival", 2, day(1), 1, 2),
    ]
    input_rows = [record[:3] for record in expected for _ in range(record[3])]
    with settings(spark, {HOT_KEY_ROWS_CONF: hot_from}):
        counts_df = count_variants(
            create_dataframe(spark, "k string, v bigint, batch_date date", input_rows),
            "k",
        )
        assert to_multiset(counts_df) == to_multiset(expected)
