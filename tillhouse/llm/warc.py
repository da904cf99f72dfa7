"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Records are range-partitioned and sorted by URL, with boundaries that depend only on the data. Each task writes its
range to temporary files, rolling over by compressed size, and renames each finished file to include its content hash.
The manifest is committed last and readers open only the files it lists, so orphan files from failed or retried tasks
are never read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import warc_records as records
from tillhouse.llm.batches import split_batches_by_bytes
from tillhouse.llm.columns import (
    column,
    array_literal,
    null_to_empty,
    with_range_bucket,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.storage import Storage

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_url string, last_url string"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, record_id string, refers_to_record string, file string, offset bigint"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 600
_BATCH_BYTES = 4 << 20
_RECORDS_PER_BATCH = 256
# Input is split into up to 256 ranges of 8 MB. For larger inputs, a range's uncompressed size is 16x the file size.
_SMALL_RANGE_BYTES = 8 << 20
_SMALL_RANGES = 256
_FILES_PER_RANGE = 16
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class ArchiveOptions:
    """Write options that, together with the input pages, fully determine the archive's bytes."""

    file_bytes: int = 100_000_000
    # Duplicate payloads of at least this size are written as revisit records; None disables deduplication.
    revisit_from_bytes: int | None = 0
    date: str = "1970-01-01T00:00:00Z"
    level: int = 3


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _encode_page_record(
    page: dict, original: dict | None, options: ArchiveOptions
) -> bytes:
    payload = page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(
            page["page_id"], page["url"], digest, page["repeat"]
        ),
        "WARC-Date": options.date,
        "WARC-Target-URI": records.target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return records.encode_record(fields, http_headers + payload, options.level)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": records.record_id(
            original["page_id"], original["url"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": records.target_uri(original["url"]),
        "WARC-Refers-To-Date": options.date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return records.encode_record(fields, http_headers, options.level)


def _encode_pages(
    rows: Iterable[dict], options: ArchiveOptions
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and encoded record of each page.

    A revisit marker (a row with `original` set) must immediately precede the pages it applies to.
    """
    for _, group in groupby(rows, itemgetter("sort_key", "digest")):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield row["url"], _encode_page_record(
                    row | {"repeat": occurrence}, original, options
                )
                occurrence += 1


def _write_range(
    folder: str,
    range_id: int,
    members: Iterator[tuple[str, bytes]],
    options: ArchiveOptions,
) -> list[dict]:
    """Write one range's records and return its manifest rows. Only a single-page file may exceed the size limit."""
    fs, path = _open_folder(folder)
    manifest_rows, member = [], next(members, None)
    while member:
        stem = f"pages-{range_id:05d}-{len(manifest_rows):05d}"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(
                stem, hashlib.sha256(member[1]).hexdigest()
            ),
            "WARC-Date": options.date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = records.encode_record(
            fields,
            b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n",
            options.level,
        )
        entry = {"records": 0, "bytes": len(warcinfo), "first_url": member[0]}
        checksum = hashlib.sha256(warcinfo)
        temp_path = f"{path}/.{stem}.{uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as out:
            out.write(warcinfo)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member[1]) <= options.file_bytes
            ):
                out.write(member[1])
                checksum.update(member[1])
                entry |= {
                    "records": entry["records"] + 1,
                    "bytes": entry["bytes"] + len(member[1]),
                    "last_url": member[0],
                }
                member = next(members, None)
        filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{path}/{filename}")
        manifest_rows.append(entry | {"file": filename, "sha256": checksum.hexdigest()})
    return manifest_rows


def _sample_range_bounds(index: DataFrame, file_bytes: int) -> list[str]:
    """Return sort keys that split the records into ranges of similar byte size, sampled by hash for determinism."""
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    n_ranges = max(
        min(total_bytes // _SMALL_RANGE_BYTES, _SMALL_RANGES),
        total_bytes // (file_bytes * _FILES_PER_RANGE),
        1,
    )
    stride = max(1, total_bytes // (min(n_ranges, _MAX_RANGES) * _SAMPLES_PER_RANGE))
    sample = (
        index.where(F.pmod(F.xxhash64("sort_key"), F.lit(stride)) < record_bytes)
        .select("sort_key")
        .distinct()
    )
    return sorted(row.sort_key for row in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the records that duplicate the payload of a page with a smaller id, with that page as `original`."""
    page = F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    eligible = index.where(F.col("size") >= min_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min(page).alias("original"), F.count("*").alias("holders")
    )
    with materialized(originals.where(F.col("holders") > 1)) as duplicate_digests:
        duplicates = eligible.join(duplicate_digests, "digest").where(
            page != F.col("original")
        )
        return materialize(duplicates.select("sort_key", "digest", "original"))


def write_archive(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    *,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to `folder`, which must also be accessible to PyArrow, and return the manifest.

    Payloads are deduplicated: the page with the smallest id becomes a response record, and the others become revisit
    records that refer to it. Null html is written as an empty payload, a null or empty URL as about:blank, and invalid
    URI characters are percent-encoded. A page with a null id has no id field and ranks last in deduplication. Duplicate
    rows each produce a record of the same type. Empty input produces an empty manifest. Raises FileExistsError if the
    folder already has a committed manifest.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} holds an archive already")
    storage.make_folder(folder)
    location = storage.absolute(folder)
    manifest_schema = _arrow_schema(_MANIFEST_SCHEMA)

    page_id = column(id).cast("bigint")
    payload = null_to_empty(column(html)).cast("binary")
    sortable_id = null_to_empty(
        F.lpad(F.hex(page_id.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    )
    sort_key = F.concat(
        F.coalesce(F.concat(column(url), F.lit("\x01")), F.lit("")),
        F.lit("\x00"),
        sortable_id,
    )
    keyed = pages.select(
        sort_key.alias("sort_key"),
        F.sha1(payload).alias("digest"),
        page_id.alias("page_id"),
        column(url).alias("url"),
        payload.alias("payload"),
    )
    with materialized(
        keyed.withColumn("size", F.length("payload")).drop("payload")
    ) as index:
        bounds = _sample_range_bounds(index, options.file_bytes)
        revisits = _find_revisits(
            index,
            2**31 if options.revisit_from_bytes is None else options.revisit_from_bytes,
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
        )
        for range_id, range_rows in groupby(rows, itemgetter("range")):
            manifest_rows = _write_range(
                location, range_id, _encode_pages(range_rows, options), options
            )
            yield pa.RecordBatch.from_pylist(manifest_rows, manifest_schema)

    # Union the revisit markers with the pages and sort them together, so payloads are shuffled only once.
    bucketed = with_range_bucket(
        union_by_name([keyed, revisits]),
        "range",
        F.col("sort_key"),
        array_literal(bounds, "string"),
        len(bounds),
    )
    sorted_df = bucketed.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "range", "sort_key", "digest", F.col("original").isNull()
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.mode("append").json(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive, with its record count, size, SHA-256 and URL range."""
    if not Storage(spark, folder).exists(f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest").distinct()


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, path = _open_folder(folder)
    count = 0
    with fs.open_input_stream(f"{path}/{entry['file']}", compression=None) as stream:
        for offset, fields, block in records.decode_records(stream):
            if fields["warc-type"] == "warcinfo":
                continue
            http_headers, payload = records.split_message(block)
            is_response, digest = fields["warc-type"] == "response", fields[
                "warc-payload-digest"
            ].removeprefix("sha1:")
            if is_response and digest != records.compute_digest(payload):
                raise ValueError(
                    f"The payload at byte {offset} of {entry['file']} does not match its digest"
                )
            count += 1
            yield {
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "payload": payload if is_response else None,
                "payload_bytes": int(http_headers["content-length"]),
                "payload_digest": digest,
                "refers_to": (
                    int(fields["refers-to-page-id"])
                    if "refers-to-page-id" in fields
                    else None
                ),
                "record_id": fields["warc-record-id"],
                "refers_to_record": fields.get("warc-refers-to"),
                "file": entry["file"],
                "offset": offset,
            }
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {count} records, but the manifest lists {entry['records']}"
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream an archive's page records file by file, validating them against their digests and the manifest.

    A revisit record has a null `payload`, the size and digest of the original payload, and the original page's id
    in `refers_to`.
    """
    manifest = read_manifest(spark, folder)
    location = Storage(spark, folder).absolute(folder)
    schema = _arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in batched(_read_file(location, entry), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )
