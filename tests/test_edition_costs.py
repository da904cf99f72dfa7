"""A changed daily batch is diffed against its earlier versions once per load, not per read. All files are synthetic."""

import pytest

from tests.support import to_multiset, day, get_physical_plan
from tests.test_deliveries import codes, create_lake, make_voucher_lines
from tillhouse.schema import PROMO_FEED
from tillhouse.sources.feed_files import parse_records

FIRST, SECOND = (f"promotions/{day(n)}/a.csv" for n in (1, 2))


def test_filtering_for_malformed_lines_splits_each_line_once(spark, tmp_path):
    lines = [
        *make_voucher_lines("a", "a", ""),
        "",
        "\t\t\t\t",
        "cut",
        "x\tb\tUSED\t1\t",
    ]
    lake = create_lake(spark, tmp_path, {FIRST: lines, SECOND: ["odd", "c"]})
    with lake.source.read(["promotions"]) as text:
        malformed_df = parse_records(text, PROMO_FEED).filter("reason IS NOT NULL")
        assert get_physical_plan(malformed_df).count("split(line_text") == 1
        expected = [
            (7, "field_count", None),
            (8, "bad_value", "userid"),
            (2, "bad_header", None),
        ]
        assert to_multiset(
            malformed_df.select("line_no", "reason", "column_name")
        ) == to_multiset(expected)
