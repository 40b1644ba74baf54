"""Predefined jobs that run on a folder of input tables.

Each job takes a Spark session and the input folder, and returns a DataFrame. Any files are written to its
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. Streaming jobs process all
available input, then read back and return their output table.

If a job's result can be expressed in SQL, the job is followed by a ``*_SQL`` constant. This is a reference
query in DuckDB's dialect that shares no logic with the job, and the tests compare their results.
"""

JOB_MODULES = (
    "feed",
    "ingest",
    "dashboard",
    "history",
    "trends",
    "store",
    "catalog",
    "audits",
    "audiences",
    "graphs",
    "learning",
    "stages",
)
