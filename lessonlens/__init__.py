"""lessonlens: Spark batch and streaming analytics for an online learning platform.

The library ranks courses by how much of them viewers complete, mines keywords
from subtitle text, queries exported exam results and summarises application
logs.  Every job is a function from DataFrames to a DataFrame, built from
Spark's own operators so that Catalyst and adaptive execution plan the work.

Layout:

* ``functions``  -- column expressions (text cleaning, number parsing, log parsing, points).
* ``sources``    -- table readers with fixed schemas, text and CSV readers, writers, ingest jobs.
* ``operators``  -- reusable DataFrame operators (size-checked joins, top-k, sketches, graphs).
* ``plans``      -- the analytics queries, each as ``query(dataframes...)`` plus ``*_job(spark, tables_dir)``;
                    ``plans.models`` holds the MLlib models.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- every job by name, used by the command line (``python -m lessonlens``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
