"""Tests for ingesting CSV lines and JSON documents. The malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from reelkin.operators.ratings import RATING_KEY
from reelkin.plans import ingest
from reelkin.sources.csv_files import parse_movie_lines, parse_rating_lines, read_lines
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.rating_documents import extract_ratings
from reelkin.sources.tables import SCHEMAS
from tests.tables import assert_same_rows, to_sorted_tuples

RATING_LINES = {
    "1,2,3.5,1700000000": (1, 2, 3.5),
    '"+1","-02","4","tv, lounge"': (1, -2, 4.0),
    "9223372036854775807,-9223372036854775808,-10": (2**63 - 1, -(2**63), -10.0),
    "9223372036854775808,2,3": None,
    "userId,movieId,rating": None,
    "1, 2,3": None,
    "1,2.0,3": None,
    "1,2,3.": None,
    "1,2,1e3": None,
    "1,2,NaN": None,
    "1,2,3\n": None,
    '1,2,"3,5"': None,
    '1,2,3,"open': None,
    '1,2,3,"closed"late': None,
    "1;2;3": None,
    "١,2,3": None,
    "1,2": None,
    "": None,
    None: None,
}
VALID_BODY = '{"userId":7,"movieId":9,"rating":3.5}'
BODIES = {
    VALID_BODY: None,
    ' {"rating": 35e-1, "x": {"rating": "no"}, "movieId": 9, "user\\u0049d": 7}\n': None,
    VALID_BODY[:-1] + ',"x":{"a":1,"a":2}}': None,
    VALID_BODY[:-1]: "body",
    VALID_BODY + VALID_BODY: "body",
    VALID_BODY + "," + VALID_BODY: "body",
    VALID_BODY + "]": "body",
    VALID_BODY + "}": "body",
    VALID_BODY + ',"x":1': "body",
    f"[{VALID_BODY}]": "body",
    VALID_BODY.replace('"', "'"): "body",
    VALID_BODY.replace("3.5", "NaN"): "body",
    VALID_BODY.replace("7", "07"): "body",
    '"text"': "body",
    '""': "body",
    "null": "body",
    "": "body",
    None: "body",
    "{}": "userId",
    VALID_BODY.lower(): "userId",
    f'{{"inner":{VALID_BODY}}}': "userId",
    VALID_BODY.replace("7", '"7"'): "userId",
    VALID_BODY.replace("7", "7.0"): "userId",
    VALID_BODY.replace("7", "7e0"): "userId",
    VALID_BODY.replace("9", "9223372036854775808"): "movieId",
    VALID_BODY.replace("9", "null"): "movieId",
    VALID_BODY.replace("3.5", '"3.5"'): "rating",
    VALID_BODY.replace("3.5", "true"): "rating",
    VALID_BODY.replace("3.5", "[3.5]"): "rating",
    VALID_BODY.replace("3.5", "1e39"): "rating",
    VALID_BODY.replace("3.5", "-1e400"): "rating",
}


def make_numbered_lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), SCHEMAS["movie_lines"])


def documents(spark, bodies):
    rows = [(f"d{i}", body, None) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["rating_docs"])


def test_rating_lines_are_parsed_strictly(spark):
    parsed_df = parse_rating_lines(make_numbered_lines(spark, RATING_LINES)).drop(
        "line_no"
    )
    expected = [
        (line, *(fields or [None] * 3), fields is not None)
        for line, fields in RATING_LINES.items()
    ]
    assert_same_rows(parsed_df, expected)


def test_titles_round_trip_through_csv_quoting(spark):
    rng = random.Random(1)
    titles = [
        "".join(rng.choices('",\\ aé\U0001f3ac', k=rng.randint(1, 6)))
        for _ in range(500)
    ]
    titles += ['a",' * 100_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (movie_id, title, "Drama") for movie_id, title in enumerate(titles)
    )
    parsed_df = parse_movie_lines(
        make_numbered_lines(spark, buffer.getvalue().splitlines())
    )
    assert to_sorted_tuples(parsed_df.select("movie_id", "title")) == list(
        enumerate(titles)
    )


def test_load_movies_keeps_last_valid_line_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines = make_numbered_lines(
        spark, ["1,First", '+01,"Harbor, The (1999)",Drama', "1,,Drama", '1,""']
    )
    assert to_sorted_tuples(ingest.load_movies(lines, str(tmp_path))) == [
        (1, "Harbor, The (1999)", 2)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_sorted_tuples(quarantined_df) == [(3, "1,,Drama"), (4, '1,""')]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"{i},title" if i % 7 else "" for i in range(3000)]
    (tmp_path / "b.csv").write_text("\r\n".join(lines[1000:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:1000]) + "\n")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    assert to_sorted_tuples(read_lines(small_split_session, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_reports_first_validation_error_per_document(spark, tmp_path):
    loaded_df = ingest.load_rating_documents(documents(spark, BODIES), str(tmp_path))
    expected = [
        (f"d{i}", *([None] * 3 if error else [7, 9, 3.5]), error)
        for i, error in enumerate(BODIES.values())
    ]
    assert_same_rows(
        loaded_df.select("doc_id", *RATING_KEY, "rating", "problem"), expected
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("doc_id")
    assert_same_rows(quarantined_df, [entry for entry in BODIES.items() if entry[1]])
    assert spark.read.parquet(f"{tmp_path}/ratings").count() == 3


def test_strict_mode_accepts_valid_input_and_raises_descriptive_errors(spark, tmp_path):
    valid_df = make_numbered_lines(spark, ["1,2,3"])
    assert ingest.load_ratings(valid_df, f"{tmp_path}/a", strict=True).count() == 1
    with pytest.raises(Exception, match="line 2 cannot be read: 1,x,3"):
        ingest.load_ratings(
            make_numbered_lines(spark, ["1,2,3", "1,x,3"]), f"{tmp_path}/b", strict=True
        )
    with pytest.raises(Exception, match="line 1 cannot be read: movieId,title"):
        ingest.load_movies(
            make_numbered_lines(spark, ["movieId,title"]), f"{tmp_path}/c", strict=True
        )
    missing_rating_df = documents(spark, [VALID_BODY, '{"userId":7,"movieId":9}'])
    with pytest.raises(Exception, match="document d1 has an invalid rating"):
        ingest.load_rating_documents(missing_rating_df, f"{tmp_path}/d", strict=True)


def test_merge_recovers_from_interruption_and_is_idempotent(odd, tmp_path, stop_before):
    ratings_store = KeyedStore(odd.spark, f"{tmp_path}/current", RATING_KEY)
    quarantine = KeyedStore(odd.spark, f"{tmp_path}/quarantine", ["doc_id"])
    ratings_store.upsert(odd.current_ratings())
    with stop_before("current/versions/0000000002.json"):
        ingest.merge_documents(odd.table("rating_docs"), ratings_store, quarantine)
    assert_same_rows(ratings_store.read(), odd.current_ratings())

    first_result = to_sorted_tuples(
        ingest.merge_documents(odd.table("rating_docs"), ratings_store, quarantine)
    )
    rerun_result = ingest.merge_documents(
        odd.table("rating_docs"), ratings_store, quarantine
    )
    assert {row[-1] for row in first_result} == {"inserted", "updated", "kept"}
    assert_same_rows(rerun_result, [(*row[:-1], "kept") for row in first_result])
    invalid_df = extract_ratings(odd.table("rating_docs")).filter("problem IS NOT NULL")
    assert quarantine.count() == invalid_df.count() > 0


def test_index_tables_map_back_to_original_ids(odd, tmp_path):
    indexed_df = ingest.reindex(odd.usable_ratings(), str(tmp_path))
    for entity in ("user", "movie"):
        mapping_df = odd.spark.read.parquet(f"{tmp_path}/{entity}_index")
        assert_same_rows(
            mapping_df, indexed_df.select(f"{entity}_id", f"{entity}_idx").distinct()
        )
