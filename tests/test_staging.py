"""Test staging of source files into daily partitions, using synthetic files that include malformed lines."""

from pathlib import Path

from tests.support import at, to_multiset, day, get_physical_plan, settings, write_files
from tillhouse.plans.staging import (
    StagingCounts,
    inferred_folder,
    stage_feed,
    stage_inferred,
)
from tillhouse.quality.deliveries import batch_sequence, get_delivery_calendar
from tillhouse.schema import PROMO_FEED, TRANS_FEED, USER_FEED
from tillhouse.sources.feed_files import parse_records
from tillhouse.sources.lake import Lake

HEADER = "userid\tvoucherCode\tstatus\tcampaignID\tpromoTime"
TIME = "2024-03-10 02:30:00.5"


def write_source_files(lake, files):
    write_files(Path(lake.source.root), files)


def test_lines_are_numbered_across_input_splits_without_shuffle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "odd [name] 100%"))
    lines = [
        "header",
        *[f"line {line_no}" * (line_no % 3) for line_no in range(2, 2001)],
    ]
    write_source_files(
        lake,
        {
            "users/2024-03-01/a+b c.csv": lines,
            "users/2024-03-01/short.csv": ["other", "x"],
        },
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    ), lake.source.read(["users"]) as text_files:
        lines_df = text_files.lines().select(
            "file_path", "line_no", "line_text", "header", "is_header"
        )
        assert lines_df.rdd.getNumPartitions() > 10
        assert "BroadcastHashJoin" in get_physical_plan(lines_df)
        actual = to_multiset(lines_df)
        # Simulate executor loss: drop the cached lines, then reread them with less parallelism.
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
            assert to_multiset(text_files.lines().select(*lines_df.columns)) == actual
    path = "users/2024-03-01/a+b c.csv"
    expected = [
        (path, line_no, line, "header", line_no == 1)
        for line_no, line in enumerate(lines, start=1)
    ]
    short_file = "users/2024-03-01/short.csv"
    assert actual == to_multiset(
        [
            *expected,
            (short_file, 1, "other", "other", True),
            (short_file, 2, "x", "other", False),
        ]
    )


def test_stage_feed_maps_columns_by_name_and_quarantines_invalid_lines(lake):
    folder = "promotions/2024-03-01"
    write_source_files(
        lake,
        {
            f"{folder}/a.csv": [
                HEADER,
                f'7\t"a\t USED\t1\t{TIME}',
                "",
                "\t\t\t\t",
                "7\tcut",
                f"x\tb\tUSED\ty\t{TIME}",
            ],
            f"{folder}/b.csv": [
                "STATUS\tvouchercode",
                "USED\tc",
                "STATUS\tvouchercode",
            ],
            f"{folder}/spoiled.csv": ["userid\tchannel", "7\tweb"],
            f"{folder}/notes.txt": ["not data"],
            f"{folder}/_SUCCESS": [],
            f"{folder}/old/a.csv": [HEADER, f"7\tdeeper\tUSED\t1\t{TIME}"],
        },
    )
    assert stage_feed(lake, PROMO_FEED) == {day(1): StagingCounts(rows=4, rejected=3)}
    assert to_multiset(lake.feed(PROMO_FEED).drop("batch_date")) == to_multiset(
        [
            ('"a', 7, " USED", 1, at(TIME)),
            (None, None, None, None, None),
            ("c", None, "USED", None, None),
            ("vouchercode", None, "STATUS", None, None),
        ]
    )
    assert to_multiset(
        lake.rejected_lines(PROMO_FEED).read().drop("batch_date")
    ) == to_multiset(
        [
            (f"{folder}/a.csv", 5, "field_count", None, "7\tcut"),
            (f"{folder}/a.csv", 6, "bad_value", "userid", f"x\tb\tUSED\ty\t{TIME}"),
            (f"{folder}/spoiled.csv", 2, "bad_header", None, "7\tweb"),
        ]
    )


def test_restaging_overwrites_partition_and_quarantine_and_skips_missing_dates(
    lake, caplog
):
    day1_path = "promotions/2024-03-01/a.csv"
    day2_path = "promotions/2024-03-02/a.csv"
    write_source_files(
        lake,
        {
            day1_path: [HEADER, f"1\ta\tUSED\t1\t{TIME}"],
            day2_path: [HEADER, f"2\tb\tUSED\t1\t{TIME}", "cut"],
        },
    )
    stage_feed(lake, PROMO_FEED)
    write_source_files(
        lake,
        {
            day1_path: [HEADER],
            day2_path: [HEADER],
            "promotions/2024-03-03/notice.txt": ["skipped"],
        },
    )

    assert stage_feed(lake, PROMO_FEED, [day(2), day(3), day(4)]) == {
        day(2): StagingCounts(0, 0)
    }
    assert [row.vouchercode for row in lake.feed(PROMO_FEED).collect()] == ["a"]
    assert lake.rejected_lines(PROMO_FEED).read().isEmpty()
    assert "2024-03-03" in caplog.text and "2024-03-04" in caplog.text


def test_missing_date_returns_empty_dataframe_with_staged_schema(lake):
    with lake.source.read([lake.source.day_folder(TRANS_FEED, day(1))]) as text_files:
        df = parse_records(text_files, TRANS_FEED).select(*TRANS_FEED.staged.columns)
        assert df.isEmpty() and dict(df.dtypes) == TRANS_FEED.staged.types


def test_stage_feed_accepts_header_alias(lake):
    write_source_files(
        lake, {"promotions/2024-03-01/a.csv": ["voucherCode\tTime", f"a\t{TIME}"]}
    )
    assert stage_feed(lake, PROMO_FEED.with_aliases(time="promotime")) == {
        day(1): StagingCounts(1, 0)
    }
    assert to_multiset(lake.feed(PROMO_FEED).select("promotime")) == to_multiset(
        [(at(TIME),)]
    )


def test_schema_inference_picks_narrowest_types_per_date(spark, lake):
    write_source_files(
        lake,
        {
            "users/2024-03-01/a.csv": ["Id\tSince\tNote", "1\t2024-01-01\t", "cut"],
            "users/2024-03-02/a.csv": ["id\tsince", "2147483648\t2024-01-01"],
            "users/2024-03-02/b.csv": ["since\tscore", f"{TIME}\t-0.5"],
            "users/2024-03-02/repeats.csv": ["id\tID", "x\ty"],
            "users/2024-03-03/a.csv": ["id", "not asked for"],
        },
    )
    columns_df = stage_inferred(
        lake, {USER_FEED: [day(1), day(2)], TRANS_FEED: [day(1)]}
    )
    assert to_multiset(columns_df.drop("feed")) == to_multiset(
        [
            (day(1), "id", "int", 1, 1),
            (day(1), "since", "date", 1, 1),
            (day(1), "note", "string", 1, 0),
            (day(2), "id", "bigint", 2, 1),
            (day(2), "since", "timestamp", 2, 2),
            (day(2), "score", "double", 2, 1),
        ]
    )
    day1_df, day2_df = (
        spark.read.parquet(f"{inferred_folder(lake, USER_FEED)}/batch_date={day(n)}")
        for n in (1, 2)
    )
    assert day1_df.dtypes == [("id", "int"), ("note", "string"), ("since", "date")]
    assert to_multiset(day2_df) == to_multiset(
        [(2147483648, None, at("2024-01-01")), (None, -0.5, at(TIME))]
    )


def test_delivery_reports_distinguish_gaps_non_data_files_and_empty_files(lake):
    write_source_files(
        lake,
        {
            "users/2024-03-01/a.csv": ["userid", "1", "", "unreadable"],
            "users/2024-03-02/notice.txt": ["skipped"],
            "users/2024-03-04/a.csv": ["userid"],
            "users/2024-03-04/b.csv": ["userid"],
            "users/2024-02-30/a.csv": ["userid", "1"],
        },
    )
    assert to_multiset(batch_sequence(lake.files())) == to_multiset(
        [("users", day(1), 1, day(4), 2, 1), ("users", day(4), 2, None, None, 2)]
    )
    states = [("present", 2), ("no_data_file", 0), ("no_folder", 0), ("empty", 0)]
    missing_deliveries = [
        (feed, day(n), "no_folder", 0)
        for feed in ("promotions", "transactions")
        for n in range(1, 5)
    ]
    user_deliveries = [
        ("users", day(n), *state) for n, state in enumerate(states, start=1)
    ]
    assert to_multiset(get_delivery_calendar(lake.source)) == to_multiset(
        user_deliveries + missing_deliveries
    )
