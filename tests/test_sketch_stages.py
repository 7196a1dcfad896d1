"""Each search task uses a single Python worker."""

import numpy as np

from reelkin.operators.parcels import to_parcels
from reelkin.operators.search import Sizing, index, nearest_others
from tests.tables import to_sorted_tuples
from tests.test_costs import to_vector_set


def test_sketches_are_computed_and_serialized_in_separate_tasks(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(0)
    vectors = to_vector_set(
        spark, rng.normal(size=(600, 5)) @ rng.normal(size=(5, 128))
    )
    serialized_columns = []

    def to_parcels_spy(df):
        df.explain()
        serialized_columns.extend(df.columns)
        return to_parcels(df)

    def collect_neighbors(sizing):
        return to_sorted_tuples(
            nearest_others(vectors, 3, sizing=sizing).select(
                "id", "matches.neighbor_id"
            )
        )

    monkeypatch.setattr(index, "to_parcels", to_parcels_spy)
    assert collect_neighbors(Sizing(tile_values=200 * 128)) == collect_neighbors(
        Sizing()
    )
    assert (
        "goal" in serialized_columns
        and "ArrowEvalPython" not in capsys.readouterr().out
    )
