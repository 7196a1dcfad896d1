"""Access to a data folder's tables, prepared as query inputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelkin.models.factor_model import FactorModel
from reelkin.operators.catalog import clean, latest_items
from reelkin.operators.embedding import find_dimension_mismatches, filter_valid_vectors
from reelkin.operators.ratings import current_ratings, usable_ratings
from reelkin.sources.csv_files import movie_titles, parse_movie_lines
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.tables import read_table, table_path
from reelkin.streaming.job import FileSource
from reelkin.workspace import resolve_output_folder

# The default digest date, and the cutoff timestamp between training ratings and later ones.
REPORT_DAY = date(2024, 1, 30)
MODEL_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the tables defined in ``reelkin.sources.tables.SCHEMAS``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.root, name)

    def feed(self, name: str) -> FileSource:
        """Return a streaming file source for a table."""
        return FileSource(self.path(name))

    def items(self) -> DataFrame:
        """Return the latest tagged crawl record for each video."""
        return latest_items(self.table("video_crawls"))

    def catalog(self) -> DataFrame:
        """Return the cleaned catalog."""
        return clean(self.table("video_crawls"))

    def vectors(self) -> DataFrame:
        """Return the finite, non-zero video vectors that have the expected dimension."""
        return filter_valid_vectors(self.table("item_vectors"))

    def checked_vectors(
        self, strict: bool = False, output_dir: str | None = None
    ) -> DataFrame:
        """Like :meth:`vectors`, but also write dimension mismatches to ``vector-quarantine``.

        In ``strict`` mode, any dimension mismatch also fails the job.
        """
        vectors_df = self.table("item_vectors")
        quarantine_path = resolve_output_folder(
            self.spark, "vector-quarantine", output_dir
        )
        find_dimension_mismatches(vectors_df).write.parquet(quarantine_path)
        return filter_valid_vectors(vectors_df, strict=strict)

    def usable_ratings(self) -> DataFrame:
        """Return ratings with non-null user and movie IDs and a finite value, keeping duplicates."""
        return usable_ratings(self.table("ratings"))

    def current_ratings(self) -> DataFrame:
        """Return the latest rating for each user and movie pair."""
        return current_ratings(self.table("ratings"))

    def movies(self) -> DataFrame:
        """Return one title per movie."""
        return movie_titles(parse_movie_lines(self.table("movie_lines")))

    def model(self) -> FactorModel:
        """Load the saved rating model."""
        return FactorModel(self.table("user_factors"), self.table("movie_factors"))

    def document_store(self, output_dir: str | None = None) -> KeyedStore:
        """Create a writable store seeded with the published documents."""
        store = KeyedStore(
            self.spark, resolve_output_folder(self.spark, "documents", output_dir)
        )
        store.upsert(self.table("index_docs"))
        return store
