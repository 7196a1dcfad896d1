"""Brute-force reference implementations for validating the distributed scoring code."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np


def dot(x, y):
    return math.fsum(float(a) * float(b) for a, b in zip(x, y, strict=True))


def cosine(x, y):
    norm_x, norm_y = (float(np.float32(math.sqrt(dot(v, v)))) for v in (x, y))
    return dot(x, y) / (norm_x * norm_y)


def round_score(score):
    return (
        float(Decimal(repr(float(score))).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        + 0.0
    )


def rounded_cosine(x, y):
    return round_score(cosine(x, y))


def top_k_lists(
    queries, candidates, k, score_fn, allowed=lambda query_id, candidate_id: True
):
    """Return each query's top ``k`` ``(id, score)`` pairs. ``k`` is an int or a per-query mapping."""
    top_k = {}
    for query_id, x in queries.items():
        scored = [
            (candidate_id, score_fn(x, y))
            for candidate_id, y in candidates.items()
            if allowed(query_id, candidate_id)
        ]
        scored.sort(key=lambda entry: (-entry[1], entry[0]))
        if scored:
            top_k[query_id] = scored[: k if isinstance(k, int) else k[query_id]]
    return top_k


def solve_ridge(features, ratings, reg=0.01):
    """Return the regularised least-squares solution for one id's ratings."""
    x = np.array(features, dtype=float)
    y = np.array(ratings, dtype=float)
    return np.linalg.solve(x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y)
