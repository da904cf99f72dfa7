"""Files and corrections that are redelivered as a new version. All files are synthetic."""

import os

import pytest

from tests.support import to_multiset, day, write_files
from tests.test_deliveries import codes, counts, create_lake, make_voucher_lines
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.loading import load_batches
from tillhouse.plans.staging import stage_feed
from tillhouse.schema import PROMO_FEED
from tillhouse.sources.deliveries import SourceFolder

FIRST, SECOND, THIRD = (f"promotions/{day(n)}/a.csv" for n in (1, 2, 3))


def test_only_malformed_files_are_reread_and_fixing_them_clears_quarantine(
    spark, tmp_path, monkeypatch
):
    malformed_files = {
        f"promotions/{day(1)}/b c%.csv": [*make_voucher_lines("b"), "cut"],
        f"promotions/{day(2)}/_d.csv": ["odd", "d"],
    }
    lake = create_lake(
        spark,
        tmp_path,
        {FIRST: make_voucher_lines(*map(str, range(150_000)))} | malformed_files,
    )
    read_calls = []
    original_read_files = SourceFolder.read_files

    def spy_read_files(folder: SourceFolder, files):
        read_calls.append({file.path for file in files})
        return original_read_files(folder, files)

    monkeypatch.setattr(SourceFolder, "read_files", spy_read_files)
    assert stage_feed(lake, PROMO_FEED) == {day(1): (150_001, 1), day(2): (0, 1)}
    assert read_calls == [{FIRST, *malformed_files}, set(malformed_files)]
    rejected_df = (
        lake.rejected_lines(PROMO_FEED).read().select("file_path", "line_no", "reason")
    )
    assert to_multiset(rejected_df) == to_multiset(
        zip(malformed_files, [3, 2], ["field_count", "bad_header"])
    )

    write_files(
        tmp_path / "source", dict.fromkeys(malformed_files, make_voucher_lines("b"))
    )
    assert stage_feed(lake, PROMO_FEED) == {day(1): (150_001, 0), day(2): (1, 0)}
    assert len(read_calls) == 3 and lake.rejected_lines(PROMO_FEED).read().isEmpty()
