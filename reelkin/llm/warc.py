"""Archive web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independently compressed frames, which compress far better than single
records, and each bundle ends with a seek table of its frames. An index maps every record id to a
bundle, a frame and an offset in that frame, so fetching a record decompresses only one frame.

Tasks write the bundles directly, and Spark commits the index. Orphaned bundles from failed or
duplicate task attempts are not referenced by the index and are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.frames import salted_join
from reelkin.llm.seekable import FrameWriter, read_frame, read_seek_table
from reelkin.llm.tasks import arrow_type, batch_by_size
from reelkin.llm.warc_records import (
    RECORD_SCHEMA,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from reelkin.sources.files import Location
from reelkin.workspace import materialize_scratch_table

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_FRAMES_PER_READ = 4


class _Entry(NamedTuple):
    page_id: int | None
    record_id: str
    data: bytes


@dataclass(frozen=True)
class ArchiveConfig:
    """Rollover sizes for frames and bundles, and the compression level."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


class Archive:
    """A directory of bundles and their index, on a file system accessible to Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._bundles = (self._folder / "bundles").uri()

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        layout: ArchiveConfig = ArchiveConfig(),
    ) -> None:
        """Create the archive with one record per ``(page_id, url, html)`` row.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets
        the response record and the others get revisit records. All rows sharing that id are
        responses, and a null id sorts lowest. A null ``html`` is stored as an empty payload.
        Invalid URI characters are percent-encoded, and an empty ``url`` reads back as null.
        Records are never split, regardless of size. Empty input produces an archive without
        bundles. Fails if the directory already exists.
        """
        self._folder.require_absent()
        payload = F.coalesce("html", F.lit("")).cast("binary")
        hashed_pages = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            F.unhex(F.sha2(payload, 256)).alias("key"),
        )
        responses = materialize_scratch_table(
            hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("key")
            .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        row_type = arrow_type(INDEX_SCHEMA)
        write_partition = partial(
            _write_bundles, folder=self._bundles, date=date, layout=layout, row=row_type
        )
        (
            salted_join(hashed_pages, responses, "key", "left")
            .selectExpr(
                "page_id", "url", "payload", "nullif(response_id, page_id) AS refers_to"
            )
            .mapInArrow(write_partition, INDEX_SCHEMA)
            .write.parquet((self._folder / "index").path)
        )

    def index(self) -> DataFrame:
        """Return record locations. ``offset`` and ``length`` are bytes in the decompressed frame."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            (self._folder / "index").path
        )

    def read(self, index_rows: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` rows (default: all), skipping other frames."""
        locations = self.index() if index_rows is None else index_rows
        read_partition = partial(
            _read_records, folder=self._bundles, row=arrow_type(RECORD_SCHEMA)
        )
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        # Set the partition count explicitly, since index rows are far smaller than their records.
        return (
            locations.select("bundle", "frame", "offset", "length")
            .repartition(
                num_partitions, "bundle", F.expr(f"frame div {_FRAMES_PER_READ}")
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, RECORD_SCHEMA)
        )

    def pages(self) -> DataFrame:
        """Return all pages as ``(page_id, url, html)``, resolving revisits to their payloads."""
        records = materialize_scratch_table(self.read())
        payloads = records.filter("payload IS NOT NULL").select(
            "payload_digest", "payload"
        )
        visits = records.select("page_id", "url", "payload_digest")
        resolved = salted_join(
            visits, payloads.dropDuplicates(["payload_digest"]), "payload_digest"
        )
        return resolved.selectExpr("page_id", "url", "string(payload) AS html")


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    layout: ArchiveConfig,
    row: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    frames = batch_by_size(
        _entries(batches, date), lambda entry: len(entry.data), layout.frame_bytes
    )
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as stream:
            writer = FrameWriter(stream, layout.level)
            writer.add(build_warcinfo_record(bundle_name, date))
            for entries in chain([first_frame], frames):
                frame_index = writer.add(b"".join(entry.data for entry in entries))
                offsets = accumulate((len(entry.data) for entry in entries), initial=0)
                index_rows = [
                    (
                        entry.record_id,
                        entry.page_id,
                        bundle_name,
                        frame_index,
                        offset,
                        len(entry.data),
                    )
                    for entry, offset in zip(entries, offsets)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(index_rows, row))
                if stream.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _entries(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[_Entry]:
    for batch in batches:
        for values in zip(*batch.columns):
            page_id, url, payload, refers_to = (value.as_py() for value in values)
            yield _Entry(
                page_id, *build_page_record(page_id, url, payload, refers_to, date)
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str, row: pa.StructType
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            seek_table = read_seek_table(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = read_frame(file, seek_table[frame_index])
                records = [
                    parse_record(
                        content[
                            location["offset"] : location["offset"] + location["length"]
                        ]
                    )
                    for location in frame_locations
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(records, row))
