"""Incrementally update a rating model from a stream of ratings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.models.factor_model import FactorModel
from reelkin.models.least_squares import gram_sums, moment_sums, solve
from reelkin.operators.joins import lookup_join
from reelkin.operators.ratings import RATING_KEY, usable_ratings
from reelkin.sources.files import Location
from reelkin.sources.model_folders import load_model, save_model
from reelkin.streaming.job import FileSource, StreamJob, is_batch_pending
from reelkin.workspace import checkpoint, ensure_parallelism

# Regularization weights on a vector's squared distance from its prior. A trained vector already
# reflects many ratings, so it should take much more data to shift than a new ID's initial estimate.
TRAINED_PRIOR_WEIGHT = 20.0
NEW_PRIOR_WEIGHT = 2.0


class ModelRefreshStream(StreamJob):
    """Updates a factor model by recursive least squares, producing one servable version per batch.

    Normal equations are accumulated per ID, so older ratings are never reread. Each batch solves
    for user factors with movie factors fixed, then for movie factors using the updated users. Each
    vector is regularized toward its initial value; new IDs start at the mean user or movie vector.
    Version 1 is the initial model, and each version is saved under ``models`` for the serving jobs.

    Ratings received before ``saved_at`` are skipped because ``start`` already reflects them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: FileSource,
        start: FactorModel,
        saved_at: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._ratings = ratings
        self._start = start
        self._saved_at = saved_at
        self._state = self.store("state", "side", "id")

    def source(self) -> DataFrame:
        ratings = usable_ratings(self._ratings.read(self.spark, "ratings"))
        if self._saved_at is not None:
            ratings = ratings.filter(F.col("received_at") >= self._saved_at)
        return ratings.select(*RATING_KEY, "rating")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._state.exists():
            self._state.upsert(self._first_state(), {"means": self._mean_vectors()})
        self._save_newest()
        if is_batch_pending(self._state, batch_id):
            state = self._state.read()
            batch_df = ensure_parallelism(batch_df, *RATING_KEY)
            user_updates = checkpoint(
                self._learn(batch_df, "user", state, "movie", state)
            )
            movie_updates = self._learn(batch_df, "movie", state, "user", user_updates)
            commit_metadata = self._state.latest().note | {"batch": batch_id}
            self._state.upsert(user_updates.unionByName(movie_updates), commit_metadata)
            self._save_newest()

    def result(self) -> DataFrame:
        version = F.lit(self._state.latest().number).alias("version")
        return self._state.read().select(
            "side", "id", "rating_count", "features", version
        )

    def model_path(self, version: int | None = None) -> str:
        """Return the directory of a saved model version (default: latest)."""
        return f"{self.folder}/models/{version or self._state.latest().number:010d}"

    def model(self, version: int | None = None) -> FactorModel:
        """Load a saved model version for serving (default: latest)."""
        return load_model(self.spark, self.model_path(version))

    def _save_newest(self) -> None:
        if not Location(self.spark, self.model_path()).exists():
            latest_model = FactorModel.from_sides(self._state.read(), self._start.rank)
            save_model(latest_model, self.model_path())

    def _first_state(self) -> DataFrame:
        return self._start.sides().selectExpr(
            "side",
            "id",
            "cast(features AS array<float>) AS features",
            "0L AS rating_count",
            f"{TRAINED_PRIOR_WEIGHT}D AS anchor",
            "cast(NULL AS array<double>) AS gram",
            "cast(NULL AS array<double>) AS moment",
        )

    def _mean_vectors(self) -> dict[str, list[float]]:
        means = F.array(*[F.avg(F.col("features")[i]) for i in range(self._start.rank)])
        return dict(
            self._start.sides().groupBy("side").agg(means.alias("mean")).collect()
        )

    def _features_or_mean(self, side: str) -> Column:
        rank = self._start.rank
        mean = self._state.latest().note["means"].get(side, [rank**-0.5] * rank)
        return F.coalesce("features", F.lit(mean).cast("array<float>"))

    def _learn(
        self,
        batch_df: DataFrame,
        side: str,
        state: DataFrame,
        fixed_side: str,
        fixed_state: DataFrame,
    ) -> DataFrame:
        """Return updated state for the batch's ``side`` IDs, holding the other side fixed."""
        join_key = f"{fixed_side}_id"
        fixed_factors = fixed_state.filter(F.col("side") == fixed_side)
        fixed_factors = fixed_factors.selectExpr(f"id AS {join_key}", "features")
        observations = lookup_join(batch_df, fixed_factors, join_key, "left")
        batch_stats = (
            observations.withColumn("features", self._features_or_mean(fixed_side))
            .groupBy(F.col(f"{side}_id").alias("id"))
            .agg(
                F.count("*").alias("new_count"),
                gram_sums(self._start.rank).alias("new_gram"),
                moment_sums(self._start.rank).alias("new_moment"),
            )
        )
        prior_weight = F.coalesce("anchor", F.lit(NEW_PRIOR_WEIGHT))
        prior_moment = F.transform(
            self._features_or_mean(side), lambda x: x * prior_weight
        )
        updated_stats = batch_stats.join(
            state.filter(F.col("side") == side), "id", "left"
        ).select(
            F.lit(side).alias("side"),
            "id",
            F.expr("coalesce(rating_count, 0) + new_count AS rating_count"),
            prior_weight.alias("anchor"),
            F.coalesce(_add_arrays("gram", "new_gram"), "new_gram").alias("gram"),
            _add_arrays(F.coalesce("moment", prior_moment), "new_moment").alias(
                "moment"
            ),
        )
        features = solve("gram", "moment", F.col("anchor")).cast("array<float>")
        return updated_stats.withColumn("features", features)


def _add_arrays(x: Column | str, y: Column | str) -> Column:
    return F.zip_with(x, y, lambda a, b: a + b)
