"""Tests for running corpus queries by name from the command line."""

from reelkin.llm.__main__ import main
from tests.llm.corpus import documents, make_prose
from tests.tables import to_sorted_tuples


def test_saves_query_result(spark, tmp_path):
    documents(spark, [make_prose(1), None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_verdicts", f"--data={tmp_path}", f"--save={tmp_path}/verdicts"])
    saved_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert to_sorted_tuples(saved_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
    ]
