"""Small test corpora. All words, names and numbers are synthetic."""

import random
from itertools import product

from tests.tables import frame, to_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "né", "su", "ta"], repeat=4)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "no break and em spaces\x1cand\x85controls stay in words",
    "﻿😀 ÉCOLE İstanbul STRAẞE é ́a 中文 \x00 it's <|endoftext|> 12,5%",
    "same line\n\nsame line\n \n \nsame line\r\n",
    "x" * 50_000,
]


def make_prose(seed, n_words=80):
    """Generate random text that passes the quality rules."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame in up to three partitions. ``ids`` default to 0, 1, 2, ..."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(3)


def with_clashing_columns(df, *extra_names):
    """Add string columns whose names collide with the operators' internal columns."""
    names = [
        "row",
        "key",
        "id",
        "count",
        "size",
        "draw",
        "block",
        "place",
        "_salt",
        "a.b",
        *extra_names,
    ]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_by_id(df, id_col="doc_id"):
    """Collect a DataFrame into a dict keyed by ``id_col``, asserting that the ids are unique."""
    records = to_records(df)
    assert len({row[id_col] for row in records}) == len(records)
    return {row[id_col]: row for row in records}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
