"""Generate small edge-case versions of all tables. All values are synthetic.

The tables contain many nulls, ties, duplicates and hot keys. Each is split into two files of
shuffled rows so that streaming queries receive out-of-order data.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from reelkin.sources.tables import SCHEMAS
from tests.tables import arrow_table

FILES_PER_TABLE = 2
VIDEOS = ["a", "A", "a ", "", "007", "7", "x-1.5", "dash-", "～", "\U0001f3ac"]
VIDEOS += [f"v{i}" for i in range(40)]
TAGS = ["common", "", " ", "é", "é", "Tag", "tag", *(f"t{i}" for i in range(12))]
TITLES = [None, "", 'a "quoted" \\ title\non two lines', "plain", "\U0001f3ac "]
USERS = [-5, 0, 2**31, 2**62, *range(1, 30)]
MOVIES = [-1, 2**40, *range(0, 30)]
RATINGS = [None, math.nan, math.inf, -1.0, 0.0, 10.0, *[2.5, 3.5, 4.0, 4.0, 5.0] * 4]
# Timestamps fall on and around the model's midnight cutoff, including hour and day boundaries.
OFFSETS = [
    0,
    1,
    -1,
    1800e6,
    3600e6,
    3600e6 + 1,
    5400e6,
    -3600e6,
    -86400e6,
    -90 * 86400e6,
]
TIMESTAMPS = [
    datetime(2024, 1, 1, tzinfo=UTC) + timedelta(microseconds=m) for m in OFFSETS
]
DELAYS = [
    timedelta(0),
    timedelta(days=1),
    timedelta(days=1, microseconds=1),
    timedelta(days=400),
]


def write_edge_case_tables(folder):
    """Write all tables into ``folder``."""
    generator = _TableGenerator(random.Random(7))
    for table_name in SCHEMAS:
        rows = getattr(generator, table_name)()
        generator.dice.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            write_rows(folder, table_name, rows[part::FILES_PER_TABLE], part)


def write_rows(folder, table_name, rows, part=0):
    """Write tuples to a table as a single Parquet part file."""
    table = arrow_table(SCHEMAS[table_name], rows)
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{table_name}.parquet" / f"part-{part}.parquet")


class _TableGenerator:
    def __init__(self, rng):
        self.dice = rng
        self.pick = rng.choice

    def hot(self, values):
        """Return the hot key ``values[0]`` a third of the time, else a random value or null."""
        return values[0] if self.dice.random() < 1 / 3 else self.pick([None, *values])

    def with_repeats(self, rows):
        return rows + self.dice.choices(rows, k=len(rows) // 5)

    def vectors(self, ids, dim):
        def random_vector():
            return [self.dice.randint(-8, 8) / 4 for _ in range(10)] * (dim // 10)

        shared_vector = random_vector()
        rows = [
            (vector_id, self.pick([shared_vector, random_vector(), random_vector()]))
            for vector_id in ids
        ]
        return [*rows[:-1], (ids[-1], [0.0] * dim)]

    def video_fields(self):
        tags = [self.hot(TAGS) for _ in range(self.dice.randint(1, 7))]
        return (
            self.pick(TITLES),
            self.pick([None, [], [None], ["unknown"], ["common", "tag"], *[tags] * 8]),
            self.pick([None, -1, 0, 5, 5, 70, 900, 2**40]),
            self.hot(MOVIES),
            self.pick([None, 60]),
            self.pick(TITLES),
        )

    def video_crawls(self):
        days = [None, date(2024, 1, 26), date(2024, 1, 29), date(2024, 1, 30)]
        rows = [
            (
                i,
                self.hot(VIDEOS[:-4]),
                *self.video_fields(),
                self.pick([None, "one", "two"]),
            )
            + (self.pick([None, *TIMESTAMPS[:2]]), self.pick(days))
            for i in range(260)
        ]
        unchanged_row = (900, "settled", None, ["tag", None], *[None] * 7)
        return self.with_repeats([*rows, unchanged_row])

    def index_docs(self):
        def random_entry():
            target = self.hot([*VIDEOS, "nobody"])
            suffix = self.pick(["", "-0.83", "--0.06", "-5.0E-4", "-1.0"])
            return None if target is None else target + suffix

        def random_neighbors():
            return self.pick([None, [], *[[random_entry() for _ in range(9)]] * 8])

        rows = [
            (video_id, 1, *self.video_fields(), random_neighbors())
            for video_id in VIDEOS[:6] + VIDEOS[14:]
        ]
        return [*rows, ("settled", 900, None, ["tag", None], *[None] * 4, None)]

    def tag_vectors(self):
        return self.vectors(TAGS[:-2], 300)

    def item_vectors(self):
        invalid_vectors = [
            None,
            [1.0] * 299,
            [math.nan] * 300,
            [math.inf] * 300,
            [None] + [1.0] * 299,
        ]
        return self.vectors(VIDEOS[:20] + VIDEOS[26:], 300) + list(
            zip(VIDEOS[20:], invalid_vectors)
        )

    def publish_runs(self):
        durations = [None, 0, 59.9, 119.9, -90, 86400 * 100]
        end_times = [
            None if s is None else TIMESTAMPS[0] + timedelta(seconds=s)
            for s in durations
        ]
        counts = [None, 0, 7, 2**40]
        return self.with_repeats(
            [
                (
                    n,
                    TIMESTAMPS[0],
                    self.pick(end_times),
                    *self.dice.choices(counts, k=2),
                )
                for n in range(30)
            ]
        )

    def ratings(self):
        rows = [
            (
                self.hot(USERS),
                self.hot(MOVIES),
                self.pick(RATINGS),
                self.pick([None, *TIMESTAMPS]),
            )
            for _ in range(600)
        ]
        rows_with_duplicates = self.with_repeats(rows)
        return [
            (*row, (row[3] or TIMESTAMPS[0]) + self.pick(DELAYS))
            for row in rows_with_duplicates
        ]

    def rating_docs(self):
        def random_body():
            fields = {
                "userId": self.pick([self.hot(USERS)] * 9 + ["7", 2**63]),
                "movieId": self.pick([self.hot(MOVIES)] * 9 + [1.5]),
                "rating": self.pick([3.5, 4, 0.1, 2.5, 5, 1, "4", 1e39]),
            }
            text = json.dumps(fields)
            return self.pick([text] * 12 + [None, text[:-1], f"[{text}]", text.lower()])

        return [(f"d{i}", random_body(), self.pick(TIMESTAMPS)) for i in range(300)]

    def rating_lines(self):
        templates = ["{},{},3.5,1"] * 4 + [
            '"{}","{}","+4"',
            "{},{},NaN",
            "{}, {},1",
            '{},{},1,"',
            "",
        ]
        lines = [
            self.pick(templates).format(self.hot(USERS), self.hot(MOVIES))
            for _ in range(90)
        ]
        return [(3 * i, line) for i, line in enumerate([*lines, None])]

    def movie_lines(self):
        templates = [
            "{},Title {},Drama",
            '{},"The ""{}"", again"',
            "{}, padded {} ",
            "{},,x",
            '{},"',
        ]
        lines = [self.pick(templates).format(self.pick(MOVIES), i) for i in range(110)]
        return [(3 * i, line) for i, line in enumerate([*lines, None])]

    def user_factors(self):
        return self.vectors(USERS[:-5], 10)

    def movie_factors(self):
        return self.vectors(MOVIES[:-8], 10)

    def rec_requests(self):
        requested_counts = [None, -1, 0, 1, 5, 2**31 - 1]
        timestamps = [None, *TIMESTAMPS]
        return self.with_repeats(
            [
                (n, self.hot(USERS), self.pick(requested_counts), self.pick(timestamps))
                for n in range(90)
            ]
        )
