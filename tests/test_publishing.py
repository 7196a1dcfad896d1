"""Tests for reports, exports and document store maintenance."""

import json
from reelkin.queries.catalog import catalog_json_documents, daily_digest, trial_catalog
from tests.tables import to_sorted_tuples


def ids(df):
    return {row_id for row_id, in to_sorted_tuples(df.select("id"))}


def test_trial_catalog_returns_lowest_ids_in_order(odd):
    trial_df = trial_catalog(odd.spark, odd.root, size=7)
    assert [row.id for row in trial_df.collect()] == sorted(ids(odd.catalog()))[:7]
