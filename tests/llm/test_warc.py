"""Round-trip tests for seekable WARC archives."""

import base64
import hashlib
import re

import pytest
import zstandard
from pyspark.errors import PythonException

from reelkin.llm import queries
from reelkin.llm.seekable import read_seek_table
from reelkin.llm.warc import Archive, ArchiveConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_prose,
    with_clashing_columns,
)
from tests.tables import frame, to_records, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# The last payload is crafted to look like the start of a WARC record.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    *(make_prose(seed % 20) for seed in range(50)),
    "\r\n\r\nWARC/1.0\r\n\r\n",
]
ROWS = [
    (i, f"https://example.org/{i}?q=%20" if i % 9 else None, p)
    for i, p in enumerate(PAYLOADS)
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "an archive"


@pytest.fixture
def archive(spark, folder):
    warc_archive = Archive(spark, str(folder))
    pages = with_clashing_columns(
        frame(spark, PAGES_SCHEMA, ROWS).coalesce(2), "payload", "refers_to"
    )
    warc_archive.write(pages, layout=ArchiveConfig(frame_bytes=3000, bundle_bytes=3000))
    return warc_archive


def test_digests_match_payloads_and_revisits_refer_to_max_page_id(spark, run_query):
    actual = collect_by_id(
        run_query(queries.archived_pages, pages=frame(spark, PAGES_SCHEMA, ROWS)),
        "page_id",
    )
    max_id_by_html = {html or "": page_id for page_id, _, html in ROWS}
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        response_id = max_id_by_html[html or ""]
        expected = {
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if response_id == page_id else "revisit",
            "refers_to": None if response_id == page_id else response_id,
        }
        assert expected.items() <= actual[page_id].items()


def test_pages_round_trip(archive):
    assert to_sorted_tuples(archive.pages()) == [
        (page_id, url, html or "") for page_id, url, html in ROWS
    ]


def test_standard_decoder_reads_bundles_and_revisits_refer_to_responses(
    archive, folder
):
    bundles = list((folder / "bundles").iterdir())
    assert len(bundles) > 2
    decoder = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decoder.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in bundles
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(ROWS) + len(bundles)
    response_ids = set(re.findall(rb"response\r\nWARC-Record-ID: (\S+)", decompressed))
    assert (
        set() < set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) <= response_ids
    )


def test_record_lookup_reads_only_its_own_frame(archive, folder):
    target = archive.index().filter("offset > 0").first()
    path = folder / "bundles" / target.bundle
    with path.open("r+b") as file:
        for frame_index, (start, size) in enumerate(read_seek_table(file)):
            if frame_index != target.frame:
                file.seek(start)
                file.write(bytes(size))
    (record,) = to_records(
        archive.read(archive.index().filter(f"record_id = '{target.record_id}'"))
    )
    assert record["page_id"] == target.page_id
    with pytest.raises(PythonException, match="ZstdError"):
        archive.read().collect()


def test_write_handles_duplicates_null_ids_small_payloads_and_malformed_urls(
    spark, folder, salted_joins
):
    rows = [(5, "a b\r\né", "long"), (5, "", "long"), (None, "u", "long")]
    rows += [(1, "u", "s"), (2, "u", "s")]
    archive = Archive(spark, str(folder))
    archive.write(frame(spark, PAGES_SCHEMA, rows), min_revisit_bytes=2)
    assert to_sorted_tuples(archive.read().select("page_id", "url", "refers_to")) == [
        (None, "u", 5),
        (1, "u", None),
        (2, "u", None),
        (5, None, None),
        (5, "a%20b%0D%0A%C3%A9", None),
    ]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, folder):
    archive = Archive(spark, str(folder))
    archive.write(frame(spark, PAGES_SCHEMA, []))
    assert archive.read().count() == 0
    with pytest.raises(FileExistsError):
        archive.write(frame(spark, PAGES_SCHEMA, ROWS))
