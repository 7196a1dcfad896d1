"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Write the given DataFrames as tables in a temporary data folder and run a query on it."""

    def run(query, **tables):
        folder = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return query(spark, str(folder))

    return run
