"""End-to-end tests for the corpus pipeline. All personal data is synthetic."""

from functools import partial

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.llm.test_packing import sequence_token_counts
from tests.tables import to_records


def test_each_stage_consumes_previous_stage_output(spark, run_query, tmp_path):
    valid_texts = [make_prose(seed, 300) for seed in range(30)] + [
        make_prose(30, 9000),
        f"{make_prose(31)} a@b.example",
    ]
    texts = [
        *valid_texts,
        valid_texts[0],
        valid_texts[30] + " more",
        valid_texts[1].upper(),
        *EDGE_CASE_TEXTS,
        valid_texts[2],
    ]
    ids = [*range(len(texts) - 1), 2]
    sources = [["a", "b", None][doc_id % 3] if doc_id != 31 else "c" for doc_id in ids]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids, sources), "pii", "n_words", "length"
    )
    packed_df = run_query(
        partial(corpus_pipeline.run, output_dir=str(tmp_path)), documents=docs_df
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, sanitised, mixed = (
        to_records(df.orderBy("doc_id")) for df in stage_dfs
    )
    assert [row["doc_id"] for row in filtered] == sorted([*range(34), 2])
    assert [row["text"] for row in deduplicated] == valid_texts
    assert [row["text"] for row in sanitised] == [
        *valid_texts[:31],
        f"{make_prose(31)} [EMAIL]",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in sanitised)
    assert all(row in sanitised for row in mixed) and mixed.count(sanitised[31]) == 2

    pieces = to_records(packed_df.orderBy("doc_id"))
    assert [row["doc_id"] for row in pieces if row["piece"] == 0] == [
        r["doc_id"] for r in mixed
    ]
    assert all(len(row["ids"]) == 4 * row["length"] for row in pieces)
    assert max(sequence_token_counts(pieces)) == 4096


def test_empty_input(spark, run_query):
    assert run_query(corpus_pipeline.run, documents=documents(spark, [])).count() == 0
