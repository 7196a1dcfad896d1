"""Entry points for all jobs and reports, each taking a session and a folder of Parquet tables.

Queries write their stores, models and reports to a new folder under ``spark.checkpoint.dir``.
To choose those paths, call the job in ``reelkin.plans`` or ``reelkin.streaming`` directly.
Where a query can be expressed in plain SQL, an equivalent DuckDB statement is defined next to
it, and the tests compare the two results.
"""
