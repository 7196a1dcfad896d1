"""KeyedStore behaves like a versioned key-value store."""

import random

import pytest

from reelkin.operators import joins
from reelkin.sources import keyed_store
from reelkin.sources.keyed_store import KeyedStore
from tests.tables import frame, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return KeyedStore(spark, f"{tmp_path}/store")


def documents(spark, **titles):
    return frame(spark, "id string, title string", titles.items())


def test_missing_store_is_empty_and_raises_on_read(store):
    assert (store.exists(), store.count(), store.notes("day date").count()) == (
        False,
        0,
        0,
    )
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        store.read()


def test_upsert_replaces_matching_rows_and_preserves_others(spark, store, tmp_path):
    store.upsert(documents(spark, a="old", b="old"))
    snapshot_df = store.read()
    assert (
        store.upsert(frame(spark, "id string, lang string", [("b", "de"), ("c", "fr")]))
        == 2
    )
    reopened = KeyedStore(spark, f"{tmp_path}/store")
    assert to_sorted_tuples(reopened.read()) == [
        ("a", "old", None),
        ("b", None, "de"),
        ("c", None, "fr"),
    ]
    assert (
        to_sorted_tuples(snapshot_df)
        == to_sorted_tuples(reopened.read(1))
        == [("a", "old"), ("b", "old")]
    )


@pytest.mark.parametrize("first_size", [5, 20_000], ids=["small store", "large store"])
def test_compaction_preserves_upserts_and_deletes(
    spark, store, monkeypatch, first_size
):
    monkeypatch.setattr(keyed_store, "MAX_LAYERS", 3)
    rng = random.Random(0)
    expected = {f"k{i}": str(rng.random()) for i in range(first_size)}
    store.upsert(documents(spark, **expected))
    base_layer = store.latest().layers[0]
    for step in range(6):
        deleted_key, *keys = (f"k{i}" for i in rng.sample(range(8), 3))
        updates = dict.fromkeys(keys, str(step))
        store.upsert(
            documents(spark, **updates), delete=documents(spark, **{deleted_key: None})
        )
        expected.pop(deleted_key, None)
        expected |= updates
    assert dict(to_sorted_tuples(store.read())) == expected
    assert store.count() == len(expected)
    assert len(store.latest().layers) <= 3 < len(store.unused_folders())
    assert (store.latest().layers[0] == base_layer) == (first_size > 5)


def test_interrupted_write_is_not_visible(spark, store, stop_before):
    store.upsert(documents(spark, a="old"))
    with stop_before("0000000002.json"):
        store.upsert(documents(spark, a="lost", b="lost"))
    assert to_sorted_tuples(store.read()) == [("a", "old")]
    store.upsert(documents(spark, c="new"))
    assert to_sorted_tuples(store.read()) == [("a", "old"), ("c", "new")]


def test_upsert_rejects_null_keys_and_type_changes(spark, store):
    store.upsert(documents(spark, a="old"))
    with pytest.raises(ValueError, match="column title is int"):
        store.upsert(frame(spark, "id string, title int", [("a", 1)]))
    with pytest.raises(Exception, match="key id is null"):
        store.upsert(frame(spark, "id string, title string", [(None, "x")]))
    assert store.latest().number == 1


def test_point_lookups_scan_small_fraction_of_rows(spark, store):
    store.upsert(spark.range(1_500_000, 0, -1, numPartitions=1))
    result_df = store.read_around(spark.range(1, 1_500_000, 130_000))
    assert len(result_df.collect()) == 12
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1_500_000 / 5


@pytest.mark.parametrize("point_lookups", [1, 1000])
def test_key_lookup_returns_latest_rows(spark, store, monkeypatch, point_lookups):
    monkeypatch.setattr(keyed_store, "MAX_POINT_LOOKUPS", point_lookups)
    store.upsert(documents(spark, a="old", b="old", c="old", d="old"))
    store.upsert(documents(spark, b="new", e="new"))
    result_df = store.read_around(documents(spark, b=None, c=None))
    assert to_sorted_tuples(result_df) == [("b", "new"), ("c", "old")]
    assert to_sorted_tuples(store.read_around(documents(spark))) == []


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_bulk_lookup_merges_only_requested_keys(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    store.upsert(spark.range(70_000).selectExpr("'old' AS title", "id"))
    updates_df = spark.range(0, 70_000, 3).selectExpr("'new' AS title", "id")
    store.upsert(updates_df, delete=spark.range(1, 70_000, 3))
    lookup_keys = range(0, 80_000, 35)
    assert len(lookup_keys) > keyed_store.MAX_POINT_LOOKUPS
    result_df = store.read_around(
        spark.range(lookup_keys.start, lookup_keys.stop, lookup_keys.step)
    )
    expected_keys = [key for key in lookup_keys if key < 70_000 and key % 3 != 1]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [("old" if key % 3 else "new", key) for key in expected_keys]
    )


def test_replace_overwrites_all_rows(spark, store):
    store.upsert(documents(spark, a="old"))
    store.replace(documents(spark, b="new"), {"reason": "rebuild"})
    assert to_sorted_tuples(store.read()) == [("b", "new")]
    assert store.latest().note == {"reason": "rebuild"}
