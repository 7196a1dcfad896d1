"""Streaming jobs that process ratings and rating documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import MICROS_PER_DAY, elapsed_micros, utc_date
from reelkin.models.factor_model import FactorModel
from reelkin.operators.evaluation import error_totals, rmse_of_totals
from reelkin.operators.ratings import RATING_KEY, usable_ratings
from reelkin.plans.ingest import extract_and_checkpoint
from reelkin.sources.rating_documents import invalid_documents, valid_documents
from reelkin.streaming.job import (
    FileSource,
    StreamJob,
    accumulate_batch,
    merge_batch,
    upsert_batch,
)
from reelkin.workspace import checkpoint, run_concurrently


class RatingDocumentStream(StreamJob):
    """Maintains the latest valid document per user and movie, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, documents: FileSource) -> None:
        super().__init__(spark, folder)
        self._documents = documents
        self._latest = self.store("ratings", *RATING_KEY)
        self.quarantine = self.store("quarantine", "doc_id")

    def source(self) -> DataFrame:
        return self._documents.read(self.spark, "rating_docs")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = extract_and_checkpoint(batch_df)
        valid_df = valid_documents(parsed_df).withColumn("versions", F.lit(1))
        run_concurrently(
            self.spark,
            lambda: upsert_batch(
                self.quarantine, batch_id, invalid_documents(parsed_df)
            ),
            lambda: merge_batch(
                self._latest, batch_id, valid_df, self._latest_per_pair
            ),
        )

    def result(self) -> DataFrame:
        return self._latest.read().select(
            *RATING_KEY, "rating", "doc_id", "indexed_at", "versions"
        )

    @staticmethod
    def _latest_per_pair(documents: DataFrame) -> DataFrame:
        latest = F.max(F.struct("indexed_at", "rating", "doc_id")).alias("latest")
        deduped_df = documents.groupBy(*RATING_KEY).agg(
            latest, F.sum("versions").alias("versions")
        )
        return deduped_df.select(*RATING_KEY, "latest.*", "versions")


class DailyRatingStream(StreamJob):
    """Counts and averages each movie's ratings per UTC day, deduplicating redelivered events.

    An event is late if it was first received more than a day after ``rated_at``. The earliest
    delivery may be processed last, so the totals must handle corrections as well as new events.
    """

    def __init__(self, spark: SparkSession, folder: str, ratings: FileSource) -> None:
        super().__init__(spark, folder)
        self._ratings = ratings
        self._events = self.store("events", "rated_at", *RATING_KEY, "rating")
        self._totals = self.store("totals", "rated_on", "movie_id")

    def source(self) -> DataFrame:
        ratings = usable_ratings(self._ratings.read(self.spark, "ratings"))
        return ratings.filter("rated_at IS NOT NULL")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self._events.key
        is_late = F.bool_and(elapsed_micros("rated_at", "received_at") > MICROS_PER_DAY)
        incoming_df = batch_df.groupBy(*key).agg(is_late.cast("int").alias("late"))
        stored_df = (
            self._events.read_around(batch_df)
            if self._events.exists()
            else incoming_df.limit(0)
        )
        joined_df = incoming_df.join(
            stored_df.withColumnRenamed("late", "was_late"), key, "left"
        )
        changes_df = checkpoint(joined_df.filter("was_late IS NULL OR late < was_late"))
        deltas_df = changes_df.select(
            "movie_id",
            utc_date("rated_at").alias("rated_on"),
            F.expr("if(was_late IS NULL, 1, 0) AS rating_count"),
            F.expr("if(was_late IS NULL, rating, 0) AS rating_sum"),
            F.expr("late - coalesce(was_late, 0) AS late_count"),
        )
        # Commit totals first: once the events are committed, a replay cannot recompute the deltas.
        accumulate_batch(self._totals, batch_id, deltas_df)
        upsert_batch(self._events, batch_id, changes_df.drop("was_late"))

    def result(self) -> DataFrame:
        mean_rating = F.expr("rating_sum / rating_count AS mean_rating")
        totals = self._totals.read()
        return totals.select(
            "movie_id", "rated_on", "rating_count", mean_rating, "late_count"
        )


class PredictionErrorStream(StreamJob):
    """Tracks a model's prediction error and share of unknown IDs per UTC arrival date."""

    def __init__(
        self, spark: SparkSession, folder: str, ratings: FileSource, model: FactorModel
    ) -> None:
        super().__init__(spark, folder)
        self._ratings, self._model = ratings, model
        self._totals = self.store("totals", "received_on")

    def source(self) -> DataFrame:
        ratings = usable_ratings(self._ratings.read(self.spark, "ratings"))
        return ratings.select(
            *RATING_KEY, "rating", utc_date("received_at").alias("received_on")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        accumulate_batch(
            self._totals, batch_id, error_totals(self._model, batch_df, "received_on")
        )

    def result(self) -> DataFrame:
        mean_error = F.try_divide("error_sum", "scored").alias("mean_error")
        totals = self._totals.read()
        return totals.select(
            "received_on", "scored", "dropped", rmse_of_totals(), mean_error
        )
