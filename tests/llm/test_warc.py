"""Test WARC bundle round trips. The pages and corrupted files are synthetic."""

import base64
import hashlib
import io
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from spotwatt.llm import queries
from spotwatt.llm.seekable import SeekableReader, SeekableWriter
from spotwatt.llm.warc import BundleLayout, WarcArchive
from tests.builders import frame
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import TextGenerator, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
PAGES = [
    (9, "http://a.example/9", "<p>the same page</p>"),
    (3, "http://a.example/ü?\r\nPage-ID: 4", "<p>the same page</p>"),
    (3, "http://a.example/3", "<p>the same page</p>"),
    (None, "http://a.example/none", "<p>the same page</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
    (7, "http://a.example/7", TextGenerator()(100_000)),
    (None, None, "日本語\x00"),
    *((100 + i, f"http://b.example/{i}", TextGenerator(i % 60)(80)) for i in range(90)),
]


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = min(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


@pytest.fixture(scope="module")
def place(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "my archive"


@pytest.fixture(scope="module")
def archive(spark, place):
    warc_archive = WarcArchive(spark, str(place))
    pages_df = with_conflicting_columns(
        frame(spark, SCHEMA, PAGES).repartition(2), "payload", "text"
    )
    warc_archive.write(
        pages_df, 1, BundleLayout(4000, 8000), datetime(2022, 5, 1, tzinfo=UTC)
    )
    return warc_archive


def test_records_and_pages_round_trip(archive):
    assert_same_rows(
        archive.read().select(*COLUMNS), expected_records(PAGES, min_bytes=1)
    )
    expected = [(page_id, html or "") for page_id, _, html in PAGES]
    assert_same_rows(archive.pages().select("page_id", "html"), expected)


def test_standard_zstd_decoder_reads_bundles_as_warc(archive, place):
    bundles = list(place.glob("bundles/*.warc.zst"))
    headers = []
    for bundle in bundles:
        decoder = zstandard.ZstdDecompressor()
        stream = io.BytesIO(
            decoder.stream_reader(bundle.read_bytes(), read_across_frames=True).read()
        )
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            fields = dict(
                line.decode().removesuffix("\r\n").split(": ", 1) for line in lines
            )
            block = stream.read(int(fields["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1")
            assert stream.read(4) == b"\r\n" * 2
            headers.append(fields)
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert len(bundles) > 2 and len(headers) == len(PAGES)
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } <= response_ids
    assert {h["WARC-Date"] for h in headers} == {"2022-05-01T00:00:00Z"}


def test_index_lookup_reads_only_the_target_frame(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        frame(spark, SCHEMA, PAGES[9:69]).coalesce(1), layout=BundleLayout(3000)
    )
    target = archive.index().where("frame > 0 and offset > 0").first()
    for bundle in tmp_path.glob("bundles/*.warc.zst"):
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    (tmp_path / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"cut off")
    result_df = archive.read(archive.index().where(f"record_id = '{target.record_id}'"))
    assert rows(result_df, "payload") == [
        (TextGenerator(target.page_id - 100)(80).encode(),)
    ]


def test_seekable_reader_detects_corruption():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=10, level=1)
    assert [writer.append(b"x" * n) for n in (4, 6, 30, 1)] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    valid_bytes = sink.getvalue()
    reader = SeekableReader(sink)
    assert [len(reader.frame(index)) for index in range(len(reader))] == [10, 30, 1]
    for truncated_bytes in (b"", valid_bytes[:-1], valid_bytes[1:]):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(truncated_bytes))
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(io.BytesIO(valid_bytes.replace(b"x", b"y", 1))).frame(0)


def test_corpus_pages_round_trip(spark, folder):
    pages = rows(pq.read_table(f"{folder}/pages.parquet"))
    assert_same_rows(
        queries.archived_pages(spark, folder).select(*COLUMNS), expected_records(pages)
    )
