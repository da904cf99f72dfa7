"""Test that key-based changes locate their rows through the key index. All rows are synthetic."""

from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, to_multiset, day, create_table_df
from tests.test_deliveries import create_lake
from tests.test_loading import NOON
from tillhouse.operators.cascade import ChangeRejectedError
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.changes import UpdateKeys, Delete, Update, apply_changes
from tillhouse.plans.corrections import correct_transactions
from tillhouse.schema import PROMOTIONS, TRANS_FEED, TRANS_TYPES, TRANSACTIONS, USERS
from tillhouse.sources.key_index import KeyIndex


def write_indexed_table(lake, table, *batches: list[tuple]) -> None:
    with lake.warehouse.change() as change:
        for rows in batches:
            change.append(table, create_table_df(lake.spark, table, rows))
    KeyIndex(lake.warehouse.snapshot(), table).update()


@contextmanager
def unreadable(folder: str):
    """Temporarily corrupt a folder's Parquet files so that any job that reads them fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).glob("*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"no Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture
def vouchered(spark, tmp_path):
    lake = create_lake(spark, tmp_path, {})
    batches = (["old"], ["a", "b"], ["c", "d"])
    write_indexed_table(
        lake,
        PROMOTIONS,
        *[
            [(code, 7, "USED", 1, NOON, LOAD_TIME) for code in codes]
            for codes in batches
        ],
    )
    user_rows = [
        (userid, None, None, None, NOON, code, None)
        for userid, code in enumerate(["a", "b", None])
    ]
    with lake.warehouse.change() as change:
        change.append(USERS, create_table_df(spark, USERS, user_rows))
    return lake


def test_key_based_changes_skip_folders_without_matching_keys(spark, vouchered):
    changes = [
        Delete(
            PROMOTIONS,
            among=create_dataframe(
                spark, "vouchercode string", zip(["a", "never stored", None])
            ),
        ),
        UpdateKeys(PROMOTIONS, spark.sql("VALUES ('b', 'a')")),
        Update(
            PROMOTIONS,
            {"status": F.lit("REVOKED")},
            among=create_dataframe(spark, "vouchercode string", zip("ac")),
        ),
        Update(USERS, {"vouchercode": F.lit("old")}, where=F.isnull("vouchercode")),
    ]
    with unreadable(vouchered.folders(PROMOTIONS)[0]):
        apply_changes(vouchered.warehouse, changes)
    expected_statuses = {"old": "USED", "a": "REVOKED", "c": "REVOKED", "d": "USED"}
    assert to_multiset(
        vouchered.table(PROMOTIONS).select("vouchercode", "status")
    ) == to_multiset(expected_statuses.items())
    assert to_multiset(
        vouchered.table(USERS).select("userid", "vouchercode")
    ) == to_multiset([(1, "a"), (2, "old")])
    assert to_multiset(vouchered.keys(PROMOTIONS).keys()) == to_multiset(
        zip(expected_statuses)
    )


def test_duplicate_key_and_dangling_reference_are_rejected_using_only_the_index(
    spark, vouchered
):
    invalid_changes = {
        "already_stored": UpdateKeys(PROMOTIONS, spark.sql("VALUES ('d', 'old')")),
        "unknown_": Update(
            USERS, {"vouchercode": F.lit("older")}, where=F.isnull("vouchercode")
        ),
    }
    with unreadable(vouchered.folders(PROMOTIONS)[0]):
        for rule, change in invalid_changes.items():
            with pytest.raises(ChangeRejectedError, match=f"1 {rule}"):
                apply_changes(vouchered.warehouse, [change])


def test_correction_reads_only_the_folder_containing_its_transaction(spark, lake):
    with lake.warehouse.change() as change:
        change.append(
            TRANS_TYPES, create_table_df(spark, TRANS_TYPES, [(1, "purchase")])
        )
    write_indexed_table(
        lake,
        TRANSACTIONS,
        *[[(key, 1, 7, NOON, 1, 1, Decimal(1), None, LOAD_TIME)] for key in "st"],
    )
    corrections_df = create_table_df(
        spark,
        TRANS_FEED.staged,
        [(key, 1, 7, NOON, 1, 1, 2.0, None, day(1)) for key in "tu"],
    )
    with unreadable(lake.folders(TRANSACTIONS)[0]):
        correct_transactions(lake, corrections_df, LOAD_TIME)
    assert dict(lake.table(TRANSACTIONS).select("transid", "amount").collect()) == {
        "s": 1,
        "t": 2,
        "u": 2,
    }
    assert lake.table(TRANSACTIONS).count() == 3
