"""WARC archives: lossless round trips, deterministic output, and handling of uncommitted or corrupt files."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, records
from tillhouse.llm import warc
from tillhouse.llm.warc import ArchiveOptions, read_archive, write_archive
from tillhouse.operators.frames import create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
RNG = random.Random(6)
# Synthetic pages, one of which tries to inject a forged WARC record.
ROWS = [
    (
        n,
        f"http://example.org/{n % 70}",
        generate_text(RNG, 100) if n % 3 else "<p>hot</p>",
    )
    for n in range(5, 205)
] + [
    (-1, None, None),
    (1, "", ""),
    (2, "http://example.org/é a\r\nWARC-Type: forged", "é😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "http://example.org/long", generate_text(RNG, 50_000)),
    (4, "http://example.org/twice", "twice"),
    (4, "http://example.org/twice", "twice"),
    (None, "http://example.org/a", "twice"),
]


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("least_bytes", [0, 6, None])
def test_round_trip_stores_duplicate_payloads_as_revisits(
    spark, tmp_path, as_on_a_cluster, least_bytes
):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, ROWS).withColumns(
        dict.fromkeys(("digest", "range", "payload"), F.lit(0))
    )
    write_archive(
        pages_df, str(tmp_path), ArchiveOptions(revisit_from_bytes=least_bytes)
    )
    actual = records(read_archive(spark, str(tmp_path)))

    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in ROWS
            if (text or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            least_bytes is not None
            and len(payload) >= least_bytes
            and page_id != original_id
        )
        record_fields = (
            ("revisit", None, original_id)
            if is_revisit
            else ("response", payload, None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    assert Counter(tuple(row[name] for name in columns) for row in actual) == expected
    page_id_by_record = {row["record_id"]: row["page_id"] for row in actual}
    assert len(page_id_by_record) == len(ROWS) and all(
        page_id_by_record.get(row["refers_to_record"]) == row["refers_to"]
        for row in actual
    )


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_SMALL_RANGE_BYTES", 50_000)
    pages_df = create_dataframe(spark, PAGES_SCHEMA, ROWS)
    options = ArchiveOptions(file_bytes=8_000)
    manifest = records(
        write_archive(pages_df.repartition(5), str(tmp_path / "a"), options)
    )
    write_archive(pages_df.orderBy(F.desc("html")), str(tmp_path / "b"), options)

    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b") and not list(
        tmp_path.glob("*/.*.open")
    )
    assert {row["file"]: row["sha256"] for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert all(row["bytes"] <= 8_000 or row["records"] == 1 for row in manifest)
    assert 1 < len({name[:11] for name in files}) < len(files)
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    sorted_df = read_archive(spark, str(tmp_path / "a")).orderBy("file", "offset")
    assert [row.page_id for row in sorted_df.collect()] == [
        row[0] for row in sorted(ROWS, key=lambda row: (row[1] or "", row[0] or 0))
    ]


def test_only_committed_and_intact_files_are_read(spark, tmp_path):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, ROWS[:5])
    archive_dir = str(tmp_path)
    (tmp_path / "pages-00000-00000-left-by-a-lost-task.warc.gz").write_bytes(
        b"made-up rubbish"
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)
    (entry,) = records(write_archive(pages_df, archive_dir))
    assert read_archive(spark, archive_dir).count() == 5
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)

    (tmp_path / entry["file"]).write_bytes(
        (tmp_path / entry["file"]).read_bytes()[:-20]
    )
    with pytest.raises(Exception, match="cut off"):
        read_archive(spark, archive_dir).collect()
