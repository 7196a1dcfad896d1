"""A matrix factorization rating model stored as user and movie factor tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import unrolled_dot
from reelkin.operators.joins import lookup_join_all
from reelkin.operators.pairs import partial_dots
from reelkin.operators.search import VectorSet

RANK = 10


@dataclass(frozen=True)
class FactorModel:
    """User and movie latent factors whose dot product predicts a rating.

    Attributes:
        users: ``(user_id, features)``, one row per user.
        movies: ``(movie_id, features)``, one row per movie.
        rank: The number of latent factors per vector.
        drop_unseen: Whether rows with an unknown id are dropped, or predicted as NaN.
    """

    users: DataFrame
    movies: DataFrame
    rank: int = RANK
    drop_unseen: bool = True

    @classmethod
    def from_sides(cls, factors: DataFrame, rank: int = RANK) -> FactorModel:
        """Build a model from ``(side, id, features)`` rows."""
        users, movies = (
            factors.filter(F.col("side") == side).selectExpr(
                f"id AS {side}_id", "features"
            )
            for side in ("user", "movie")
        )
        return cls(users, movies, rank)

    def sides(self) -> DataFrame:
        """Union both tables as ``(side, id, features)``, with side ``'user'`` or ``'movie'``."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "features")
        movies = self.movies.selectExpr("'movie' AS side", "movie_id AS id", "features")
        return users.unionByName(movies)

    def for_users(self, users: DataFrame) -> FactorModel:
        """Restrict the model to ``users``, which must be distinct, keeping their extra columns."""
        return replace(self, users=self.users.join(users, "user_id"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unrounded, unclipped ``prediction`` to rows with ``user_id`` and ``movie_id``."""
        how = "inner" if self.drop_unseen else "left"
        users = self.users.selectExpr("user_id", "features AS _user")
        movies = self.movies.selectExpr("movie_id", "features AS _movie")
        joined = lookup_join_all(pairs, {"user_id": users, "movie_id": movies}, how)
        prediction = F.coalesce(
            unrolled_dot("_user", "_movie", self.rank), F.lit(float("nan"))
        )
        return joined.select(*pairs.columns, prediction.alias("prediction"))


def predict_with_models(
    models: Mapping[str, FactorModel], pairs: DataFrame
) -> DataFrame:
    """Add one prediction column per model to the rows whose user and movie exist in all models.

    The models' vectors are concatenated, so the rows are shuffled once, without vectors attached.
    """

    def concat_factors(key: str, tables: list[DataFrame]) -> VectorSet:
        aliased = [
            df.select(key, F.col("features").alias(name))
            for name, df in zip(models, tables)
        ]
        joined = reduce(lambda left, right: left.join(right, key), aliased)
        return VectorSet.of(
            joined.select(key, F.concat(*models)).toDF("id", "features")
        )

    vectors = {
        "user_id": concat_factors(
            "user_id", [model.users for model in models.values()]
        ),
        "movie_id": concat_factors(
            "movie_id", [model.movies for model in models.values()]
        ),
    }
    slice_bounds = pairwise(
        accumulate((model.rank for model in models.values()), initial=0)
    )
    return partial_dots(
        pairs,
        vectors,
        {name: slice(*bounds) for name, bounds in zip(models, slice_bounds)},
    )
