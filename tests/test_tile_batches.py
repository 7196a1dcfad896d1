"""Batches streamed to a tile stay bounded in size regardless of input volume."""

import pyarrow as pa

from reelkin.operators.tiles import stream_tiles

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def largest_batch(session, input_mb):
    def count_batch_rows(passing):
        for batch in passing:
            yield pa.record_batch({"parcels": [len(batch)]})

    parcel_expr = "binary(rpad(string(id), 1000000, '.')) AS parcel"
    parcels_df = session.range(input_mb).selectExpr("0 AS tile", parcel_expr)
    batch_sizes_df = stream_tiles(
        count_batch_rows, "parcels bigint", 1, passing=parcels_df
    )
    max_batch_rows, total_rows = batch_sizes_df.selectExpr(
        "max(parcels)", "sum(parcels)"
    ).first()
    assert total_rows == input_mb
    return max_batch_rows


def test_batch_size_does_not_scale_with_parcel_count(spark):
    session = spark.newSession()
    assert largest_batch(session, 10) == largest_batch(session, 60) <= 6


def test_respects_session_batch_size_config(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert largest_batch(session, 20) == 20
