"""Validate rating models: exact solutions against NumPy, trained models on held-out ratings."""

import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from reelkin.operators.ratings import RATING_KEY
from tests import brute_force
from tests.tables import to_records, to_sorted_tuples

SIDES = ("user", "movie")


def rating_rows(ratings_df):
    return to_sorted_tuples(ratings_df.select(*RATING_KEY, "rating"))


def collect_factor_vectors(factors_df):
    rows = to_records(factors_df)
    return [
        {r["id"]: np.array(r["features"]) for r in rows if r["side"] == side}
        for side in SIDES
    ]


def solve_side(ratings, side, fixed_factors):
    grouped = defaultdict(list)
    for row in ratings:
        if row[1 - side] in fixed_factors:
            grouped[row[side]].append((fixed_factors[row[1 - side]], row[2]))
    return {
        entity_id: brute_force.solve_ridge(*zip(*rows)).tolist()
        for entity_id, rows in grouped.items()
    }


def compute_rmse(user_factors, movie_factors, ratings):
    return np.sqrt(
        np.mean(
            [
                (user_factors[u] @ movie_factors[m] - rating) ** 2
                for u, m, rating in ratings
            ]
        )
    )


def side_counts(rows):
    return Counter((side, row[i]) for row in rows for i, side in enumerate(SIDES))


def test_fit_als_runs_as_first_job_of_application(odd_dir):
    script = """
import sys
from reelkin.models.als import AlsSettings, fit_als
from reelkin.queries.data_folder import DataFolder
from reelkin.session import build_session

data = DataFolder(build_session(settings={"spark.master": "local[1]"}), sys.argv[1])
assert fit_als(data.usable_ratings(), AlsSettings(rank=5, iterations=1)).users.count()
"""
    command = [sys.executable, "-c", script, odd_dir]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
