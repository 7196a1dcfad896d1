"""Streaming jobs that process recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import MICROS_PER_HOUR
from reelkin.models.factor_model import FactorModel
from reelkin.operators.followups import (
    USER_HOUR,
    count_followups,
    with_followed_hours,
    with_request_hour,
)
from reelkin.operators.ratings import RATING_KEY, usable_ratings
from reelkin.operators.recommend import recommend_for_requests
from reelkin.sources.files import Location
from reelkin.sources.keyed_store import KeyedStore
from reelkin.streaming.job import FileSource, StreamJob, upsert_batch
from reelkin.workspace import checkpoint_with_metrics, run_concurrently


class RequestStream(StreamJob):
    """Serves each request exactly once, even if it arrives late or is duplicated.

    Each batch atomically writes one immutable Parquet table under ``answers``. Served request IDs
    are stored for deduplication across batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, requests: FileSource, model: FactorModel
    ) -> None:
        super().__init__(spark, folder)
        self._requests, self._model = requests, model
        self._answers = Location(spark, f"{folder}/answers")
        self._answered = self.store("answered", "request_id")

    def source(self) -> DataFrame:
        return self._requests.read(self.spark, "rec_requests").drop("requested_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        output_dir = self._answers / f"{batch_id:010d}"
        if not output_dir.exists():
            if self._answered.exists():
                served_ids = self._answered.read_around(batch_df)
                batch_df = batch_df.distinct().join(
                    served_ids, "request_id", "left_anti"
                )
            responses = recommend_for_requests(self._model, batch_df)
            movie_ids = F.col("recommendations.movie_id").alias("movie_ids")
            with output_dir.staged() as tmp:
                responses.select("*", movie_ids).drop("recommendations").write.parquet(
                    tmp.path
                )
        request_ids = self.spark.read.schema("request_id bigint").parquet(
            output_dir.path
        )
        upsert_batch(self._answered, batch_id, request_ids)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._answers.path, recursiveFileLookup=True)


class FollowupStream(StreamJob):
    """Counts the movies rated in the hour after each request, and how many were recommended.

    Requests and ratings can arrive in either order with unbounded delay, so both are logged and
    counts are recomputed for the user-hour buckets affected by each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests: FileSource,
        ratings: FileSource,
        model: FactorModel,
    ) -> None:
        super().__init__(spark, folder)
        self._requests = requests
        self._ratings = ratings
        self._model = model
        self._request_log = self.store("requests", "request_id")
        self._rating_log = self.store("ratings", "rated_at", *RATING_KEY)
        self._followups = self.store("followups", "request_id")

    def source(self) -> DataFrame:
        requests = (
            self._requests.read(self.spark, "rec_requests").drop("wanted").dropna()
        )
        ratings = usable_ratings(self._ratings.read(self.spark, "ratings"))
        rating_events = ratings.select(*self._rating_log.key).dropna()
        return requests.unionByName(rating_events, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = batch_df.select("request_id", "user_id", "requested_at").dropna()
        ratings = batch_df.select(*self._rating_log.key).dropna()
        buckets = with_request_hour(requests).select(*USER_HOUR)
        buckets = buckets.unionByName(
            with_followed_hours(ratings).select(*USER_HOUR)
        ).distinct()
        (affected_buckets, hour_range), _, _ = run_concurrently(
            self.spark,
            lambda: checkpoint_with_metrics(
                buckets, first=F.min("hour"), last=F.max("hour")
            ),
            lambda: upsert_batch(self._request_log, batch_id, requests.distinct()),
            lambda: upsert_batch(self._rating_log, batch_id, ratings.distinct()),
        )

        def read_time_range(log: KeyedStore, timestamp_col: str) -> DataFrame:
            """Read the time range affected by this batch. Predicate pushdown skips other files."""
            bounds = (hour_range["first"] or 0, (hour_range["last"] or 0) + 2)
            start, end = (
                F.timestamp_micros(F.lit(hour * MICROS_PER_HOUR)) for hour in bounds
            )
            return log.read().filter(F.col(timestamp_col).between(start, end))

        requests = with_request_hour(read_time_range(self._request_log, "requested_at"))
        ratings = with_followed_hours(read_time_range(self._rating_log, "rated_at"))
        affected_df = requests.join(affected_buckets, USER_HOUR, "left_semi")
        upsert_batch(
            self._followups,
            batch_id,
            count_followups(affected_df, ratings, self._model),
        )

    def result(self) -> DataFrame:
        return self._followups.read()
