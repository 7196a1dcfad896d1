"""Run one corpus query on a folder of tables: ``python -m reelkin.llm NAME --data DIR``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelkin.llm import queries
from reelkin.session import build_session

QUERIES = (
    queries.archived_pages,
    queries.embedding_duplicates,
    queries.packed_sequences,
    queries.personal_data_findings,
    queries.quality_ablation,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.shuffled_shards,
    queries.simhash_duplicates,
    queries.source_mix,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query that the arguments name, in the active session or a new one."""
    by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="reelkin.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("name", choices=by_name, metavar="NAME", help="%(choices)s")
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--save", help="write the result here as Parquet instead of printing it"
    )
    args = parser.parse_args(argv)
    result = by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
