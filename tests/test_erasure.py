"""User erasure: which rows are deleted, which files stay untouched, and recovery after an interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    day,
    get_file_mtimes,
    create_table_df,
    write_files,
)
from tests.test_changes import column, dangling, seed_lake
from tests.test_deliveries import HEADER
from tests.test_loading import NOON
from tillhouse.plans.changes import Update, apply_changes
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.staging import (
    inferred_folder,
    stage_feed,
    stage_inferred,
    get_staged_delivery,
)
from tillhouse.schema import PROMO_FEED, PROMOTIONS, TRANSACTIONS, USER_FEED, USERS
from tillhouse.sources.partitions import PartitionedTable


def owners(path: str) -> set:
    table = pq.ParquetFile(path).read()
    return set(table["userid"].to_pylist()) if "userid" in table.column_names else set()


def test_erasure_purges_rows_skips_unaffected_folders_and_recovers_from_interruption(
    spark, lake, monkeypatch
):
    # Synthetic deliveries: user 1 appears with others on day 1, alone on day 2, and not at all on day 3.
    userids_by_day = {1: ["1", "2", "2", ""], 2: ["1"], 3: ["3"]}
    lines = {
        n: [f"{userid}\tv\tUSED\t1\t{NOON}" for userid in userids]
        for n, userids in userids_by_day.items()
    }
    write_files(
        Path(lake.source.root),
        {f"promotions/{day(n)}/a.csv": [HEADER, *lines[n]] for n in lines},
    )
    stage_feed(seed_lake(lake), PROMO_FEED)
    updates_df = create_table_df(
        spark,
        USER_FEED.staged,
        [(userid, None, 1, 1, NOON, day(1)) for userid in (1, 4)],
    )
    lake.staging(USER_FEED).add(updates_df, {day(1): "late"})
    apply_changes(lake.warehouse, [Update(TRANSACTIONS, {"pmcid": F.lit(5)})])
    mtimes_before = {
        file: mtime
        for file, mtime in get_file_mtimes(Path(lake.root)).items()
        if file.endswith(".parquet")
    }
    affected_dirs = {Path(file).parent for file in mtimes_before if 1 in owners(file)}
    requests_df = spark.sql("VALUES (1), (1), (NULL), (77)")
    original_write = PartitionedTable.write

    def interrupt_staging_write(table, df):
        if "/staging/" in table.path:
            raise KeyboardInterrupt
        original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "write", interrupt_staging_write)
        erase_users(lake, requests_df)
    assert lake.table(USERS).count() == 3 and lake.feed(PROMO_FEED).count() == 6
    assert erase_users(lake, requests_df) == 3

    mtimes_after = get_file_mtimes(Path(lake.root))
    userids_by_file = {
        file: owners(file) for file in mtimes_after if file.endswith(".parquet")
    }
    assert not any(
        1 in userids or (2 in userids and USERS.name in file)
        for file, userids in userids_by_file.items()
    )
    assert all(
        mtimes_after.get(file) == mtime
        for file, mtime in mtimes_before.items()
        if Path(file).parent not in affected_dirs
    )
    assert column(lake, USERS, "vouchercode") == {3: "b", 4: "c", 5: None} and dangling(
        lake
    ) == ["stray", 5]
    assert column(lake, PROMOTIONS, "batch_date") == {
        "b": day(2),
        "c": day(3),
        "stray": day(3),
    }
    assert to_multiset(
        lake.warehouse.snapshot(1).read(TRANSACTIONS).select("userid", "pmcid")
    ) == to_multiset([(2, None), (3, None)])
    assert to_multiset(
        lake.feed(PROMO_FEED).select("userid", "batch_date")
    ) == to_multiset([(2, day(1)), (2, day(1)), (None, day(1)), (3, day(3))])
    assert to_multiset(lake.feed(USER_FEED)) == to_multiset(
        updates_df.filter("userid = 4")
    )
    assert [
        get_staged_delivery(lake.staging(PROMO_FEED), day(n)).staged for n in (1, 2, 3)
    ] == [3, 0, 1]
    assert (
        erase_users(lake, requests_df) == 0
        and get_file_mtimes(Path(lake.root)) == mtimes_after
    )


def test_erases_user_from_inferred_schema_partitions_for_any_userid_type(spark, lake):
    # Synthetic files in which userid is inferred as fractional, inferred as a string, or missing.
    files = {
        1: ["userid\ta.b", "1.0\tx", "2.5\ty"],
        2: ["userid", "1", "one"],
        3: ["gender", "1"],
    }
    write_files(
        Path(lake.source.root),
        {f"users/{day(n)}/a.csv": lines for n, lines in files.items()},
    )
    stage_inferred(lake, {USER_FEED: None})
    assert erase_users(lake, spark.range(1, 2)) == 2
    remaining_rows = [
        to_multiset(
            spark.read.parquet(
                f"{inferred_folder(lake, USER_FEED)}/batch_date={day(n)}"
            )
        )
        for n in files
    ]
    assert remaining_rows == [
        to_multiset([("y", 2.5)]),
        to_multiset([("one",)]),
        to_multiset([(1,)]),
    ]
