"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, frame and offset within the frame. Spark commits the index and readers rely only on
it, so orphaned bundles from failed or retried tasks are never read.

Records are built and parsed with built-in Spark expressions; Python only handles frame I/O. The
folder must be accessible from every executor through an Arrow file system.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spotwatt.llm.batches import slice_batches_by_bytes
from spotwatt.llm.corpus import text_or_empty
from spotwatt.llm.seekable import SeekableReader, SeekableWriter
from spotwatt.llm.skew import salted_join
from spotwatt.scaling.shuffles import repartition_by_key
from spotwatt.sources.files import Location

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FRAMES_PER_READ = 16
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)


@dataclass(frozen=True)
class BundleLayout:
    """Uncompressed bytes per frame, compressed bytes per bundle, and the compression level."""

    frame_bytes: int = 1 << 17
    bundle_bytes: int = 1 << 30
    level: int = 3


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC bundles and their index."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        layout: BundleLayout = BundleLayout(),
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        smallest id is stored as a response, and the others as revisits of it. Null ids sort last,
        and rows that tie for the smallest id are all responses. Null html becomes an empty payload.
        A null URL is written as ``about:blank``, and line breaks in URLs are percent-encoded.
        Record ids derive from the page id and payload, so duplicate rows produce duplicate records.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records = _build_records(
            _add_revisit_references(pages, min_revisit_bytes), date
        )
        bundles_uri = self._bundles()

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in slice_batches_by_bytes(batches)
                for row in batch.to_pylist()
            )
            for first_row in rows:
                yield _write_bundle(bundles_uri, chain([first_row], rows), layout)

        index = records.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA))
        index.sortWithinPartitions("record_id").write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index of record locations."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read all records, or those of the given index entries, decompressing only their frames.

        Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
        ``record_id``, ``url`` and ``payload``. A response's size and digest are recomputed from its
        payload. A revisit has no payload, and reports those of the response that it refers to.
        """
        bundles_uri = self._bundles()

        def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_entries = (
                entry for batch in batches for entry in batch.to_pylist()
            )
            for bundle, bundle_entries in groupby(
                partition_entries, itemgetter("bundle")
            ):
                yield from _read_bundle(bundles_uri, bundle, bundle_entries)

        locations = (self.index() if entries is None else entries).select(
            *INDEX_SCHEMA.names[2:]
        )
        bucketed = locations.withColumn(
            "stretch", F.floor(F.col("frame") / FRAMES_PER_READ)
        )
        ordered = repartition_by_key(
            bucketed, "bundle", "stretch"
        ).sortWithinPartitions("bundle", "frame")
        return _parse_records(
            ordered.mapInArrow(read_bundles, "warc binary, http binary, body binary")
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for every record, with revisits resolved."""
        records = self.read()
        payloads = records.groupBy("payload_digest").agg(
            F.first("payload", ignorenulls=True).alias("html"),
            F.count("*").alias("n_rows"),
        )
        resolved = salted_join(
            records.drop("payload"), payloads, ["payload_digest"], "page_id"
        )
        return resolved.select("page_id", "url", F.col("html").cast("string"))

    def _bundles(self) -> str:
        return (Location(self.spark, self.folder) / "bundles").address()


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, converting 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
        return F.translate(digits, BASE32_DIGITS, BASE32)

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _add_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: for a duplicate payload, the id of the page that stores the original."""
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        payload_digest(payload),
    ).toDF("page_id", "url", "payload", "digest")
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    joined = salted_join(hashed, originals, ["digest"], "page_id", "left")
    return joined.withColumn("refers_to", F.nullif("original", "page_id"))


def _record_id(page_id: Column) -> Column:
    """Build a name-based (version 5) UUID from a page's id and digest."""
    name_hash = F.sha1(F.concat_ws(" ", page_id, F.col("digest")))
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block with its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(fields[name]).cast("string"))
        for name in fields
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF)).cast("binary")


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("refers_to"))),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields), F.col("block"), F.lit(BLANK_LINE)
    )
    return (
        pages.withColumn(
            "block", F.concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
        )
        .withColumn("record_id", _record_id(F.col("page_id")))
        .select("record_id", "page_id", record.alias("text"))
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(header_col: str, name: str) -> Column:
        return F.regexp_extract(
            F.col(header_col).cast("string"), f"{CRLF}{name}: ([^{CRLF}]*)", 1
        )

    record_type = extract_field("warc", "WARC-Type")
    payload = F.when(record_type == "response", F.col("body"))
    declared_bytes = extract_field("http", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        extract_field("warc", "WARC-Payload-Digest"), ":", -1
    )
    return records.select(
        extract_field("warc", "Page-ID").try_cast("long").alias("page_id"),
        F.coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        F.coalesce(payload_digest(payload), declared_digest).alias("payload_digest"),
        record_type.alias("record_type"),
        extract_field("warc", "Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        extract_field("warc", "WARC-Record-ID").alias("record_id"),
        extract_field("warc", "WARC-Target-URI").alias("url"),
        payload.alias("payload"),
    )


def _write_bundle(
    bundles_uri: str, rows: Iterator[dict], layout: BundleLayout
) -> pa.RecordBatch:
    """Write rows to a new bundle until it is full, and return their index entries."""
    fs, folder = FileSystem.from_uri(bundles_uri)
    fs.create_dir(folder)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    entries = []
    with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as sink:
        writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
        for row in rows:
            location = (bundle, *writer.append(row["text"]), len(row["text"]))
            entries.append((row["record_id"], row["page_id"], *location))
            if sink.tell() >= layout.bundle_bytes:
                break
        writer.finish()
    return pa.record_batch(list(zip(*entries)), schema=INDEX_SCHEMA)


def _read_bundle(
    bundles_uri: str, bundle: str, entries: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(bundles_uri)
    with fs.open_input_file(f"{folder}/{bundle}") as source:
        reader = SeekableReader(source)
        for frame_idx, group in groupby(entries, itemgetter("frame")):
            frame = reader.frame(frame_idx)
            records = [
                frame[entry["offset"] : entry["offset"] + entry["length"]]
                for entry in group
            ]
            parts = (
                record.removesuffix(BLANK_LINE).split(BLANK_LINE, 2)
                for record in records
            )
            yield pa.record_batch(
                list(zip(*parts, strict=True)), ["warc", "http", "body"]
            )
