"""Jobs that maintain the catalog and the published neighbor lists between daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.entries import encode_matches
from reelkin.operators.catalog import filter_tagged, latest_items
from reelkin.operators.embedding import TagEmbedder
from reelkin.operators.history import TRACKED_COLUMNS, state, versions
from reelkin.operators.joins import lookup_join
from reelkin.operators.links import validate_neighbor_lists
from reelkin.operators.neighbors import NEIGHBOR_COUNT, tagged_vectors
from reelkin.operators.search import VectorSet, top_matches
from reelkin.operators.spellings import canonicalize_tags, build_canonical_tag_map
from reelkin.sources.keyed_store import KeyedStore
from reelkin.workspace import (
    checkpoint,
    run_concurrently,
    materialize_scratch_table,
    write_table,
)


def repair_lists(
    store: KeyedStore, tag_vectors: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Rebuild invalid neighbor lists from the stored tags, and upsert only those documents.

    A document whose tags yield no vector is left unchanged. Returns ``(id, problem, rebuilt, sim)``
    for every document, with ``problem`` from before the repair and ``sim`` from after it.
    """
    documents = store.read()
    problems, vectors = run_concurrently(
        store.spark,
        lambda: checkpoint(validate_neighbor_lists(documents, k)),
        lambda: tagged_vectors(documents, TagEmbedder(tag_vectors)),
    )
    to_repair = VectorSet.of(vectors.rows.join(problems.dropna(), "id", "left_semi"))
    neighbor_lists = top_matches(to_repair, vectors, k, exclude_self=True)
    rebuilt = documents.join(to_repair.rows, "id", "left_semi").join(
        neighbor_lists, "id", "left"
    )
    sim = F.coalesce(encode_matches("matches"), F.array())
    store.upsert(rebuilt.withColumn("sim", sim).drop("matches"))

    report = problems.join(
        to_repair.rows.selectExpr("id", "true AS rebuilt"), "id", "left"
    )
    return report.fillna({"rebuilt": False}).join(
        store.read().select("id", "sim"), "id"
    )


def update_history(crawls: DataFrame, folder: str) -> DataFrame:
    """Merge ``crawls`` into the SCD Type 2 history under ``folder``, and return the full history.

    A late-arriving crawl can split an existing version, so a compact log of all crawls is stored
    alongside the versions and used to recompute the affected videos. The merge is idempotent and
    accepts out-of-order crawls. If it is interrupted, rerun it with the same crawls.
    """
    spark = crawls.sparkSession
    history = KeyedStore(spark, f"{folder}/versions", ["item_id", "version"])
    crawl_log = KeyedStore(spark, f"{folder}/sightings", ["item_id", "crawl_id"])
    valid_crawls = filter_tagged(crawls).filter("created_time IS NOT NULL")
    incoming = materialize_scratch_table(
        valid_crawls.select("item_id", "created_time", "crawl_id", state()).distinct()
    )
    affected_ids = incoming.select("item_id").distinct()

    def read_affected(store: KeyedStore) -> DataFrame:
        return lookup_join(
            store.read_around(affected_ids), affected_ids, "item_id", "left_semi"
        )

    log_entries = (
        incoming.unionByName(read_affected(crawl_log)).distinct()
        if crawl_log.exists()
        else incoming
    )
    new_versions = checkpoint(versions(log_entries))
    attributes = valid_crawls.select(*TRACKED_COLUMNS)
    stale_versions = None
    if history.exists():
        attributes = attributes.union(read_affected(history).select(*TRACKED_COLUMNS))
        stale_versions = read_affected(history).join(
            new_versions, history.key, "left_anti"
        )
    upserts = lookup_join(
        new_versions, attributes.distinct().select("*", state()), "state"
    )
    columns = [*history.key, *TRACKED_COLUMNS, "crawl_count", "valid_from", "valid_to"]
    history.upsert(upserts.select(columns), delete=stale_versions)
    crawl_log.upsert(incoming)
    return history.read()


def merge_tag_spellings(crawls: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables ``spellings`` (tag to canonical name) and ``catalog`` (canonicalized tags).

    The output catalog has the crawl schema, so the content jobs can read it. Returns
    ``(id, tags, respelled, dropped)`` for every video.
    """
    items = materialize_scratch_table(latest_items(crawls))
    tag_map = write_table(build_canonical_tag_map(items), f"{output_dir}/spellings")
    canonicalized = checkpoint(canonicalize_tags(items, tag_map))
    canonicalized.drop("respelled", "dropped").write.parquet(f"{output_dir}/catalog")
    return canonicalized.selectExpr("item_id AS id", "tags", "respelled", "dropped")
