"""Which movies a user rated within an hour of asking for recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.times import MICROS_PER_HOUR, period_number
from reelkin.models.factor_model import FactorModel
from reelkin.operators.ratings import RATING_KEY
from reelkin.operators.recommend import (
    PICK_COUNT,
    explode_recommendations,
    recommend_for_subset,
)
from reelkin.workspace import checkpoint

USER_HOUR = ["user_id", "hour"]


def with_request_hour(requests: DataFrame) -> DataFrame:
    """Add the clock ``hour`` in which each request was made."""
    return requests.withColumn("hour", _hour_of("requested_at"))


def with_followed_hours(ratings: DataFrame) -> DataFrame:
    """Repeat each rating for both clock hours whose requests it can follow."""
    own = _hour_of("rated_at")
    return ratings.withColumn("hour", F.explode(F.array(own, own - 1)))


def count_followups(
    requests: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Count, per followed request, the movies rated in the next hour and the served among them.

    Both inputs carry their ``hour``, and requests are distinct. Requests and ratings are never
    paired, which would be quadratic for a busy user. Each rated movie instead switches a counter
    on and off along the user's hour, and a request reads the running sum at its own instant.
    """
    instant = F.unix_micros("rated_at")
    same_hour = _hour_of("rated_at") == F.col("hour")
    spans = checkpoint(
        ratings.join(requests.select(*USER_HOUR).distinct(), USER_HOUR, "left_semi")
        .groupBy(*USER_HOUR, "movie_id")
        .agg(
            F.max(F.when(same_hour, instant + 1)).alias("off"),
            F.min(F.when(~same_hour, instant - MICROS_PER_HOUR)).alias("on"),
        )
    )
    served = explode_recommendations(recommend_for_subset(model, spans, PICK_COUNT))
    marked = spans.join(
        served.select(*RATING_KEY, F.lit(1).alias("served")), RATING_KEY, "left"
    )

    # A movie counts from the start of the hour until its last rating in it, and again from
    # an hour before its first rating in the next one.
    switches = F.array(
        _change_event(
            F.when(F.col("off").isNotNull(), F.col("hour") * MICROS_PER_HOUR), 1
        ),
        _change_event(F.col("off"), -1),
        _change_event(F.when(F.col("on").isNotNull(), F.greatest("on", "off")), 1),
    )
    changes = (
        marked.select(*USER_HOUR, "served", F.inline(switches))
        .filter("instant IS NOT NULL")
        .groupBy(*USER_HOUR, "instant")
        .agg(
            F.sum("change").alias("rated"),
            F.sum(F.expr("change * served")).alias("hit"),
        )
    )
    readings = requests.withColumn("instant", F.unix_micros("requested_at"))
    so_far = Window.partitionBy(*USER_HOUR).orderBy("instant")
    counted = readings.unionByName(changes, allowMissingColumns=True).select(
        "request_id",
        "user_id",
        F.sum("rated").over(so_far).alias("rated_movies"),
        F.coalesce(F.sum("hit").over(so_far), F.lit(0)).alias("served_hits"),
    )
    return counted.filter("request_id IS NOT NULL AND rated_movies > 0")


def _hour_of(instant: str) -> Column:
    return period_number(F.unix_micros(instant), MICROS_PER_HOUR)


def _change_event(instant: Column, change: int) -> Column:
    return F.struct(instant.alias("instant"), F.lit(change).alias("change"))
