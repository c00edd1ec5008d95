"""Write web pages to gzip-compressed WARC archives and read archives in byte-range splits.

Tasks access files through Arrow, which supports shared local directories, HDFS, S3, GCS and Azure.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha1,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.errors import TableExistsError
from filmloom.llm.tasks import SLICE_BYTES, map_partitions
from filmloom.llm.warc_records import (
    ArchiveReader,
    WarcRecord,
    format_head,
    gzip_member,
    split_head,
    parse_int_header,
)
from filmloom.llm.words import null_to_empty
from filmloom.operators.joins import lookup_join
from filmloom.session import has_data, materialize, qualify_path, get_shuffle_partitions

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, url string, page_id bigint, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, "
    "headers map<string, string>"
)

# The default split size targets one split per shuffle partition, clamped to these bounds.
MIN_SPLIT_BYTES = 256 << 10
MAX_SPLIT_BYTES = 64 << 20

# Standard WARC profile for a revisit record that refers to a payload with the same digest.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) to a new folder and return the files written.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    `page_id` is stored as a response, and the others as revisits that refer to it. Each task writes
    to a hidden temp file and then renames it, so failed or retried tasks leave no partial archive.

    A null `html` becomes an empty payload, and a null `url` becomes about:blank. Rows that tie for
    the largest `page_id` are all responses. A null `page_id` is omitted from its record and sorts
    below any other. Extra columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if has_data(spark, folder):
        raise TableExistsError(f"{folder} already holds files")
    payload = null_to_empty("html").cast("binary")
    url = make_valid_utf8("url").alias("url")
    rows = pages.select(
        "page_id", url, payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = materialize(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    records = lookup_join(
        rows, originals, ["digest"], "left", spread_by=spark_partition_id()
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=qualify_path(spark, folder), date=timestamp
    )
    return materialize(
        map_partitions(records, write_partition, "file string, records bigint")
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records of the .warc.gz files in `folder` as `RECORD_SCHEMA`, without an index.

    Each task scans its split for the gzip magic bytes, validates each candidate by decompressing
    it, and reads the records that start in the split. The result does not depend on `split_bytes`,
    and a corrupt file fails the job rather than silently dropping records.

    `payload` is the body for an HTTP message and the whole block otherwise. It is null for a
    revisit, whose `payload_bytes` and `payload_digest` (unprefixed hex, taken from the header)
    describe the referenced payload. Missing headers and unparseable numbers become null, and an
    empty folder returns no rows.
    """
    if not has_data(spark, folder):
        return spark.createDataFrame([], RECORD_SCHEMA)
    num_partitions = get_shuffle_partitions(spark)
    # Coalesce because Spark partitions by file size, even though the listing reads no content.
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz").coalesce(
        num_partitions
    )
    if not split_bytes:
        total_bytes = files.agg(F.sum("length")).first()[0] or 0
        split_bytes = min(
            max(total_bytes // num_partitions, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    splits = files.select("path", "length", explode(starts).alias("start"))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read_partition = partial(_read_ranges, split_bytes=split_bytes, schema=schema)
    return map_partitions(
        splits.repartition(max(splits.count(), 1)), read_partition, RECORD_SCHEMA
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    members = (
        _serialize_record(row, date) for batch in batches for row in batch.to_pylist()
    )
    if (first := next(members, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_name = f".{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        f"{path}/{temp_name}", None, buffer_size=SLICE_BYTES
    ) as stream:
        record_count = sum(
            stream.write(member) > 0 for member in chain([first], members)
        )
    filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")
    yield pa.record_batch({"file": [f"{folder}/{name}"], "records": [record_count]})


def _serialize_record(row: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {row["digest"]}').urn}>"

    is_revisit = row["original"] not in (None, row["page_id"])
    url = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), row["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(row["payload"]),
    }
    http_head = format_head("HTTP/1.1 200 OK", http_headers)
    if not is_revisit:
        return gzip_member(headers, http_head + row["payload"])
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(row["original"]),
        "Refers-To-Page-ID": row["original"],
    }
    return gzip_member(headers | revisit_headers, http_head)


def _read_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with io.BufferedReader(filesystem.open_input_file(path), SLICE_BYTES) as stream:
            reader = ArchiveReader(split["path"], stream, split["length"])
            for record in reader.records(split["start"], split["start"] + split_bytes):
                rows.append({"file": split["path"], **_parse_record_fields(record)})
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record_fields(record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_head(record.block) if is_http else ({}, record.block)
    is_revisit = headers["warc-type"] == "revisit"
    content_length = parse_int_header(http_headers.get("content-length"))
    return {
        "offset": record.start,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int_header(headers.get("page-id")),
        "refers_to": parse_int_header(headers.get("refers-to-page-id")),
        "payload_bytes": content_length if is_revisit else len(payload),
        "payload_digest": _digest_to_hex(headers.get("warc-payload-digest", "")),
        "payload": None if is_revisit else payload,
        "headers": headers,
    }


def _digest_to_hex(digest: str) -> str | None:
    """Convert an `algorithm:value` digest to hex. By convention SHA-1 is base32 and others hex."""
    value = digest.partition(":")[2].upper()
    is_base32 = digest.lower().startswith("sha1:") and re.fullmatch(
        "[A-Z2-7]{32}", value
    )
    return base64.b32decode(value).hex() if is_base32 else value.lower() or None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
