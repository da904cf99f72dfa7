"""Source files with arbitrary names, and their arrival notification stream. All files are synthetic."""

import time
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from tests.support import to_multiset, day, settings
from tests.test_deliveries import codes, counts
from tillhouse.sources import raw_files
from tillhouse.sources.raw_files import RawFolder

EDGE_CASE_FILENAMES = [
    "_x.csv",
    ".x.csv",
    "a:b.csv",
    "é [1]*{,}?.csv",
    "back\\slash.csv",
    ".csv",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("ranges")


@limits(deadline=None)
@given(st.text("ab\r\n", max_size=30), st.integers(1, 9))
def test_byte_ranges_yield_each_line_once_for_any_split_size(folder, text, split_size):
    (folder / "_a.csv").write_bytes(text.encode())
    raw_folder = RawFolder(f"file:{folder}")
    (file,) = raw_folder.files("_a.csv")
    with patch.multiple(raw_files, _PROBE_BYTES=2, _CHUNK_BYTES=4):
        chunks = [
            chunk
            for start in range(0, file.size, split_size)
            for chunk in raw_folder.lines(file, start, start + split_size)
        ]
    assert sum(chunks, []) == text.encode().splitlines()


def test_invalid_filename_matches_no_files(folder):
    assert [
        RawFolder(f"file:{folder}").files(name) for name in ("a\0.csv", "a" * 5000)
    ] == [[], []]


def test_split_read_of_hidden_file_matches_native_spark_reader(spark, lake):
    lines = [
        f"line é {n}" * (n % 3) + ("\n", "\r\n", "\r")[n % 7 % 3] for n in range(900)
    ]
    content = "".join(["\N{BYTE ORDER MARK}header\r\n", *lines])
    (batch_dir := Path(lake.source.root, "users", str(day(1)))).mkdir(parents=True)
    for name in ("_twin.csv", "twin.csv"):
        (batch_dir / name).write_bytes(content.encode() + b"no line end")
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}),
        lake.source.read([f"users/{day(1)}/_twin.csv"]) as hidden,
        lake.source.read([f"users/{day(1)}/twin.csv"]) as visible,
    ):
        hidden_df, visible_df = (
            text.lines().select("line_no", "line_text", "header")
            for text in (hidden, visible)
        )
        assert hidden_df.rdd.getNumPartitions() > 10 and to_multiset(
            hidden_df
        ) == to_multiset(visible_df)
