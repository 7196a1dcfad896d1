"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelkin import queries
from reelkin.functions.messages import DEFAULT_WORDING, Wording
from reelkin.models.als import AlsSettings
from reelkin.models.tag_model import TagModelSettings, fit_tag_model
from reelkin.operators.catalog import clean, latest_items
from reelkin.operators.embedding import filter_valid_vectors
from reelkin.operators.recommend import PICK_COUNT
from reelkin.plans import content, publishing, serving, training, upkeep
from reelkin.queries.data_folder import DataFolder
from reelkin.session import build_session
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.model_folders import load_tag_model, save_tag_model
from reelkin.sources.outbox import Outbox
from reelkin.sources.search_index import WRITERS, Connector, DocumentIndex
from reelkin.sources.tables import read_catalog
from reelkin.streaming.crawls import CatalogStream, DigestStream, NewVideoStream
from reelkin.streaming.model_refresh import ModelRefreshStream
from reelkin.streaming.ratings import (
    DailyRatingStream,
    PredictionErrorStream,
    RatingDocumentStream,
)
from reelkin.streaming.requests import FollowupStream, RequestStream

Command = Callable[[SparkSession, Namespace], None]

# Stream name -> (job class, streaming source tables, loader for its static inputs).
_STREAMS = {
    "catalog": (CatalogStream, ["video_crawls"], lambda data: []),
    "digest": (DigestStream, ["video_crawls"], lambda data: []),
    "new-videos": (
        NewVideoStream,
        ["video_crawls"],
        lambda data: [data.table("tag_vectors"), data.table("index_docs")],
    ),
    "rating-documents": (RatingDocumentStream, ["rating_docs"], lambda data: []),
    "daily-ratings": (DailyRatingStream, ["ratings"], lambda data: []),
    "prediction-error": (
        PredictionErrorStream,
        ["ratings"],
        lambda data: [data.model()],
    ),
    "model-refresh": (ModelRefreshStream, ["ratings"], lambda data: [data.model()]),
    "requests": (RequestStream, ["rec_requests"], lambda data: [data.model()]),
    "followups": (
        FollowupStream,
        ["rec_requests", "ratings"],
        lambda data: [data.model()],
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``reelkin.queries`` that take ``data_dir``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries_by_name[name] = function
    return queries_by_name


# An option is required unless it has a default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "catalog": {"help": "Parquet table of raw crawls"},
    "store": {"help": "folder of the keyed document store"},
    "documents": {"help": "Parquet table of documents"},
    "outbox": {"help": "folder that receives message payloads"},
    "output": {"help": "new folder for the job's tables"},
    "tag-model": {"help": "folder of a tag model"},
    "vectors": {"help": "Parquet table of (id, features)"},
    "model": {"help": "folder of a rating model"},
    "legacy-model": {"help": "folder of a rating model in the older layout"},
    "ratings-csv": {"help": "headerless CSV of user id, movie id and rating"},
    "movies-csv": {"help": "headerless CSV of movie id and title"},
    "requests": {"help": "Parquet table of requests or users"},
    "users": {
        "default": None,
        "help": "Parquet table of users whose lists are written apart",
    },
    "user": {"type": int, "help": "a user id"},
    "count": {"type": int, "default": PICK_COUNT, "help": "movies per user"},
    "day": {
        "type": date.fromisoformat,
        "default": None,
        "help": "the digest's day, else today",
    },
    "heading": {
        "default": DEFAULT_WORDING.heading,
        "help": "first message of the digest",
    },
    "link-prefix": {
        "default": DEFAULT_WORDING.link_prefix,
        "help": "an address before its id",
    },
    "parallelism": {
        "type": int,
        "default": None,
        "help": "tasks at once, else all cores",
    },
    "seed": {"type": int, "default": 42, "help": "fixes the random start of training"},
    "format": {"default": "parquet", "help": "Spark data source of the documents"},
    "resource": {"help": "index name or path of the documents"},
    "option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for the source",
    },
    "id-field": {
        "default": None,
        "help": "document id, if the source has bare documents",
    },
    "time-field": {
        "default": None,
        "help": "when a document was indexed, with --id-field",
    },
    "writers": {
        "type": int,
        "default": WRITERS,
        "help": "the most tasks that write to the index",
    },
    "saved-tags": {
        "default": None,
        "help": "folder of a tag model; without it, one is trained",
    },
    "history": {"help": "folder of the catalog's history; reuse it to add crawls"},
    "model-date": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "when the rating model was saved; a refresh skips the ratings received earlier",
    },
    "output-dir": {
        "default": None,
        "help": "folder for the models and tables that a query writes",
    },
    "data": {"help": "folder of Parquet tables"},
    "state": {"help": "folder of the stream's stores and progress; reuse it to resume"},
    "interval": {
        "default": None,
        "help": "such as '1 minute'; without it, stop when caught up",
    },
    "save": {
        "default": None,
        "help": "write the result here as Parquet instead of printing it",
    },
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


@_register_command(
    "similar-videos", "catalog store outbox day parallelism seed heading link-prefix"
)
def _similar_videos(spark: SparkSession, args: Namespace) -> None:
    """Learn tag vectors, publish each video's 20 nearest and announce the run."""
    store = KeyedStore(spark, args.store)
    announcer = _build_announcer(spark, args)
    result = content.similar_items(
        args.catalog, store, announcer, args.day, args.parallelism, args.seed
    )
    print(result.summary.first().payload)


@_register_command(
    "similar-videos-to-index",
    "catalog saved-tags format resource option writers outbox day heading link-prefix",
)
def _similar_videos_to_index(spark: SparkSession, args: Namespace) -> None:
    """Send each video's 20 nearest to a search index, count there and announce the run."""
    index = DocumentIndex(spark, _build_connector(args), args.writers)
    announcer = _build_announcer(spark, args)
    result = content.similar_items_to_index(
        args.catalog, index, announcer, args.saved_tags, args.day
    )
    print(result.summary.first().payload)


@_register_command("fit-tags", "catalog tag-model parallelism seed")
def _fit_tags(spark: SparkSession, args: Namespace) -> None:
    """Train a tag model and save it."""
    settings = TagModelSettings(seed=args.seed, partitions=args.parallelism)
    catalog_df = clean(read_catalog(spark, args.catalog))
    save_tag_model(fit_tag_model(catalog_df, settings), args.tag_model)


@_register_command("similar-videos-from-tags", "catalog tag-model store parallelism")
def _similar_videos_from_tags(spark: SparkSession, args: Namespace) -> None:
    """Publish each video's 20 nearest under a saved tag model."""
    store = KeyedStore(spark, args.store)
    published_count = content.similar_items_from_saved_tags(
        args.catalog, args.tag_model, store, args.parallelism
    )
    print(f"published {published_count} documents")


@_register_command("similar-video-ids", "catalog vectors store")
def _similar_video_ids(spark: SparkSession, args: Namespace) -> None:
    """Publish the bare ids of each video's 21 nearest."""
    vectors_df = filter_valid_vectors(spark.read.parquet(args.vectors), strict=True)
    published_count = content.similar_item_ids(
        args.catalog, vectors_df, KeyedStore(spark, args.store)
    )
    print(f"published {published_count} documents")


@_register_command("digest", "catalog outbox day heading link-prefix")
def _digest(spark: SparkSession, args: Namespace) -> None:
    """Post the day's three most watched videos."""
    items_df = latest_items(read_catalog(spark, args.catalog))
    print(_build_announcer(spark, args).post_digest(items_df, args.day).first().payload)


@_register_command("import-documents", "documents store")
def _import_documents(spark: SparkSession, args: Namespace) -> None:
    """Publish an existing table of documents, one per id, to the store."""
    published_count = KeyedStore(spark, args.store).upsert(
        spark.read.parquet(args.documents)
    )
    print(f"published {published_count} documents")


@_register_command("refresh-fields", "catalog store")
def _refresh_fields(spark: SparkSession, args: Namespace) -> None:
    """Update the stored documents' fields, keeping their neighbor lists."""
    catalog_df = clean(read_catalog(spark, args.catalog))
    result_df = publishing.refresh_fields(catalog_df, KeyedStore(spark, args.store))
    result_df.groupBy("action").count().show()


@_register_command("prune", "catalog store")
def _prune(spark: SparkSession, args: Namespace) -> None:
    """Remove videos that are no longer crawled from the store and its lists."""
    crawls_df = read_catalog(spark, args.catalog)
    remaining_df = publishing.prune_departed(crawls_df, KeyedStore(spark, args.store))
    print(f"{remaining_df.count()} documents remain")


@_register_command("replay", "catalog store")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a catalog store day by day, going on from its last finished day."""
    store = KeyedStore(spark, args.store)
    publishing.replay(read_catalog(spark, args.catalog), store)
    publishing.replay_log(store).orderBy("save_date", ascending=False).show()


@_register_command("repair-lists", "store tag-model")
def _repair_lists(spark: SparkSession, args: Namespace) -> None:
    """Audit the stored neighbor lists and rebuild the faulty ones."""
    store = KeyedStore(spark, args.store)
    tag_vectors = load_tag_model(spark, args.tag_model)
    upkeep.repair_lists(store, tag_vectors).groupBy("problem", "rebuilt").count().show()


@_register_command("history", "catalog history")
def _history(spark: SparkSession, args: Namespace) -> None:
    """Add crawls to the dated history of each video's fields."""
    history_df = upkeep.update_history(read_catalog(spark, args.catalog), args.history)
    print(f"the history has {history_df.count()} versions")


@_register_command("merge-tags", "catalog output")
def _merge_tags(spark: SparkSession, args: Namespace) -> None:
    """Write a catalog in which every tag has one spelling."""
    videos_df = upkeep.merge_tag_spellings(
        read_catalog(spark, args.catalog), args.output
    )
    videos_df.groupBy().sum("respelled", "dropped").show()


@_register_command("send", "store format resource option writers")
def _send(spark: SparkSession, args: Namespace) -> None:
    """Send the stored documents to a search index, by key."""
    index = DocumentIndex(spark, _build_connector(args), args.writers)
    upserted_count = index.upsert(KeyedStore(spark, args.store).read())
    print(f"sent {upserted_count} documents; the index holds {index.count()}")


@_register_command(
    "train", "format resource option id-field time-field model users output seed"
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a rating model to rating documents, save it and write its top lists."""
    source = _build_connector(args, args.id_field, args.time_field)
    settings = AlsSettings(seed=args.seed)
    users_df = spark.read.parquet(args.users) if args.users else None
    result = training.train_and_evaluate(
        spark, source, args.model, args.output, users_df, settings
    )
    print(f"training RMSE: {result.rmse}")


@_register_command("convert-model", "legacy-model model")
def _convert_model(spark: SparkSession, args: Namespace) -> None:
    """Copy a rating model from the older layout to the current one."""
    training.convert_legacy(spark, args.legacy_model, args.model)


@_register_command("titled-picks", "ratings-csv movies-csv model requests output count")
def _titled_picks(spark: SparkSession, args: Namespace) -> None:
    """Write one string of titles per requested user to the table ``picks``."""
    users_df = spark.read.parquet(args.requests)
    recs_df = serving.recommend_titles(
        args.ratings_csv, args.movies_csv, args.model, users_df, args.output, args.count
    )
    recs_df.write.parquet(f"{args.output}/picks")


@_register_command("legacy-picks", "movies-csv legacy-model requests output")
def _legacy_picks(spark: SparkSession, args: Namespace) -> None:
    """Write titles and scores per request to the table ``picks``."""
    requests_df = spark.read.parquet(args.requests)
    recs_df = serving.titled_products(
        args.movies_csv, args.legacy_model, requests_df, args.output
    )
    recs_df.write.parquet(f"{args.output}/picks")


@_register_command("user-picks", "movies-csv legacy-model user count")
def _user_picks(spark: SparkSession, args: Namespace) -> None:
    """Print one user's best titles with their scores."""
    recs_df = serving.recommend_products_for_user(
        spark, args.movies_csv, args.legacy_model, args.user, args.count
    )
    recs_df.show(args.count, truncate=False)


@_register_command("stream", "data state interval model-date")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Follow the files that arrive in a data folder's tables."""
    stream_cls, sources, load_inputs = _STREAMS[args.name]
    data = DataFolder(spark, args.data)
    options = {"saved_at": args.model_date} if stream_cls is ModelRefreshStream else {}
    job = stream_cls(
        spark, args.state, *map(data.feed, sources), *load_inputs(data), **options
    )
    job.start(args.interval).awaitTermination()
    job.result().show()


@_register_command("query", "data save output-dir")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run any query on a data folder."""
    query = discover_queries()[args.name]
    has_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, args.data, **({"output_dir": args.output_dir} if has_output_dir else {})
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _build_announcer(spark: SparkSession, args: Namespace) -> publishing.Announcer:
    wording = Wording(heading=args.heading, link_prefix=args.link_prefix)
    return publishing.Announcer(Outbox(spark, args.outbox), wording)


def _build_connector(args: Namespace, *fields: str | None) -> Connector:
    options = dict(option.partition("=")[::2] for option in args.option)
    return Connector(args.format, args.resource, options, *fields)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelkin", description="Video recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices_by_command = {"stream": _STREAMS, "query": discover_queries()}
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if name in choices_by_command:
            choices = sorted(choices_by_command[name])
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="%(choices)s"
            )
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in the active Spark session or a new one."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
