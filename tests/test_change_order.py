"""Changes in a change set apply in order, so each sees earlier key changes. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_table_df
from tillhouse.operators.cascade import ChangeRejectedError
from tillhouse.plans.changes import Delete, Update, apply_changes
from tillhouse.schema import MERCHANTS

EXISTING_ROWS = [(1, "one"), (2, "two")]


def make_delete(appid: int) -> Delete:
    return Delete(MERCHANTS, F.col("appid") == appid)


def make_update(current_appid: int, **values) -> Update:
    return Update(
        MERCHANTS,
        {name: F.lit(value) for name, value in values.items()},
        F.col("appid") == current_appid,
    )


CASES = {
    "a freed key is taken": (
        lambda: [make_delete(1), make_update(2, appid=1)],
        [(1, "two")],
    ),
    "a deleted row stays so": (
        lambda: [make_delete(1), make_update(1, appid=3)],
        [(2, "two")],
    ),
    "an updated row moves": (
        lambda: [make_update(1, appname="new"), make_update(1, appid=3)],
        [(3, "new"), (2, "two")],
    ),
    "keys are swapped by way of a third": (
        lambda: [
            make_update(1, appid=3),
            make_update(2, appid=1),
            make_update(3, appid=2),
        ],
        [(2, "one"), (1, "two")],
    ),
}


@pytest.fixture
def warehouse(spark, lake):
    with lake.warehouse.change() as txn:
        txn.append(MERCHANTS, create_table_df(spark, MERCHANTS, EXISTING_ROWS))
    return lake.warehouse


@pytest.mark.parametrize(("changes", "expected"), CASES.values(), ids=CASES)
def test_key_update_sees_earlier_changes(warehouse, changes, expected):
    apply_changes(warehouse, changes())
    assert to_multiset(warehouse.read(MERCHANTS)) == to_multiset(expected)


def test_rejects_reusing_key_of_updated_row(warehouse):
    with pytest.raises(ChangeRejectedError, match="repeated_key"):
        apply_changes(
            warehouse, [make_update(1, appname="new"), make_update(2, appid=1)]
        )
    assert to_multiset(warehouse.read(MERCHANTS)) == to_multiset(EXISTING_ROWS)
