"""Streaming jobs that process crawl files."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.messages import DEFAULT_WORDING, Wording
from reelkin.operators.catalog import CRAWL_ORDER, dedupe_items, filter_tagged
from reelkin.operators.embedding import TagEmbedder
from reelkin.operators.neighbors import NEIGHBOR_COUNT, tagged_vectors
from reelkin.operators.ranking import explode_ranked, greatest_per_key
from reelkin.operators.reports import most_watched_per_day
from reelkin.operators.search import VectorSet, matcher
from reelkin.streaming.job import FileSource, StreamJob, merge_batch, upsert_batch
from reelkin.workspace import checkpoint, run_concurrently


class CatalogStream(StreamJob):
    """Maintains each video's latest tagged crawl. Late rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str, crawls: FileSource) -> None:
        super().__init__(spark, folder)
        self._crawls = crawls
        self._catalog = self.store("catalog", "id")

    def source(self) -> DataFrame:
        crawls = filter_tagged(self._crawls.read(self.spark, "video_crawls"))
        return crawls.select(F.col("item_id").alias("id"), "*").drop(
            "item_id", "spider_name"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            self._catalog, batch_id, batch_df, lambda df: dedupe_items(df, "id")
        )

    def result(self) -> DataFrame:
        return self._catalog.read()


class DigestStream(StreamJob):
    """Maintains each day's three most watched videos and their digest messages.

    A newer crawl can lower a watch count, so the latest daily count is stored for every video,
    and all days present in a batch are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        crawls: FileSource,
        wording: Wording = DEFAULT_WORDING,
    ) -> None:
        super().__init__(spark, folder)
        self._crawls, self._wording = crawls, wording
        self._readings = self.store("readings", "save_date", "item_id")
        self._digest = self.store("digest", "save_date", "rank")

    def source(self) -> DataFrame:
        crawls = filter_tagged(self._crawls.read(self.spark, "video_crawls"))
        dated_crawls = crawls.filter("save_date IS NOT NULL")
        return dated_crawls.select("item_id", "title", "watch", *CRAWL_ORDER)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self._readings.key
        merge_batch(
            self._readings,
            batch_id,
            batch_df,
            lambda df: greatest_per_key(df, key, CRAWL_ORDER),
        )
        batch_dates = batch_df.agg(F.collect_set("save_date")).first()[0]
        affected_df = self._readings.read().filter(F.col("save_date").isin(batch_dates))
        upsert_batch(
            self._digest,
            batch_id,
            most_watched_per_day(affected_df, wording=self._wording),
        )

    def result(self) -> DataFrame:
        return self._digest.read()


class NewVideoStream(StreamJob):
    """Finds each unpublished video's nearest neighbors among the published documents."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        crawls: FileSource,
        tag_vectors: DataFrame,
        documents: DataFrame,
        k: int = NEIGHBOR_COUNT,
    ) -> None:
        super().__init__(spark, folder)
        self._crawls, self._k = crawls, k
        self._tag_vectors = tag_vectors
        self._documents = documents
        self._videos = self.store("videos", "id")
        self._lists = self.store("lists", "id")

    def source(self) -> DataFrame:
        crawls = filter_tagged(self._crawls.read(self.spark, "video_crawls"))
        return crawls.select(F.col("item_id").alias("id"), "tags", *CRAWL_ORDER)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(dedupe_items(batch_df, "id"))
        new_df = incoming_df.join(self._documents, "id", "left_anti")
        find_neighbors, _ = run_concurrently(
            self.spark,
            lambda: self._nearest_published,
            lambda: merge_batch(
                self._videos, batch_id, new_df, lambda df: dedupe_items(df, "id")
            ),
        )
        affected_df = self._videos.read_around(incoming_df).join(
            incoming_df, "id", "left_semi"
        )
        vectors = tagged_vectors(affected_df, self._embedder)
        missing_vector_df = affected_df.join(vectors.rows, "id", "left_anti")
        upsert_batch(self._lists, batch_id, find_neighbors(vectors), missing_vector_df)

    def result(self) -> DataFrame:
        return explode_ranked(self._lists.read())

    @cached_property
    def _embedder(self) -> TagEmbedder:
        return TagEmbedder(self._tag_vectors)

    @cached_property
    def _nearest_published(self) -> Callable[[VectorSet], DataFrame]:
        return matcher(tagged_vectors(self._documents, self._embedder), self._k)
