"""Test that rerunning setup avoids scanning batches loaded since the first run and inserts only missing seed rows."""

import pytest

from tests.support import LOAD_TIME, to_multiset, day, create_table_df
from tests.test_loading import NOON, vouchers
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.lookups import initialize_warehouse
from tillhouse.schema import PROMOTIONS
from tillhouse.sources.warehouse import Snapshot


def make_seed_tables(spark, *codes: str | None) -> dict:
    return {
        PROMOTIONS: create_table_df(
            spark, PROMOTIONS, [(code, 1, "USED", 1, NOON, None) for code in codes]
        )
    }


@pytest.fixture
def grown(spark, lake):
    """Return a warehouse seeded with vouchers a and b, with voucher c loaded afterwards."""
    initialize_warehouse(lake.warehouse, make_seed_tables(spark, "a", "b"))
    with lake.warehouse.change() as txn:
        txn.append(
            PROMOTIONS,
            conform_to_schema(
                vouchers(spark, ("c", 1, day(1))), PROMOTIONS, LOAD_TIME, ["batch_date"]
            ),
        )
    return lake.warehouse


def test_repeated_setup_does_not_scan_later_batches(spark, grown, monkeypatch):
    scanned_folders = []
    original_scan = Snapshot._scan
    version = grown.version()

    def spy_scan(snapshot, ddl, folders, **options):
        scanned_folders.extend(folders)
        return original_scan(snapshot, ddl, folders, **options)

    monkeypatch.setattr(Snapshot, "_scan", spy_scan)
    for codes in (["a", "b"], ["a", "a"], []):
        assert initialize_warehouse(grown, make_seed_tables(spark, *codes)) == {
            PROMOTIONS.name: 0
        }
    assert grown.version() == version
    assert scanned_folders and not any(
        folder.endswith(str(day(1))) for folder in scanned_folders
    )


def test_new_seed_rows_are_validated_against_full_table(spark, grown):
    for codes in (["a", None], ["a", "d", "d"]):
        with pytest.raises(ConstraintError):
            initialize_warehouse(grown, make_seed_tables(spark, *codes))
    assert initialize_warehouse(grown, make_seed_tables(spark, "a", "c", "c", "d")) == {
        PROMOTIONS.name: 1
    }
    assert to_multiset(
        grown.read(PROMOTIONS).select("vouchercode", "userid")
    ) == to_multiset([("a", 1), ("b", 1), ("c", 7), ("d", 1)])
