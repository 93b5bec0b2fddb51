"""The jobs: reports, look-ups, bulk changes, integrity, note-to-issue and timer sessions.

Each module offers functions from DataFrames to DataFrames and, for each
job, a ``run_*`` function of ``(spark, folder)`` that reads the exported
tables from a folder.  The ``*_sql`` modules restate the results as DuckDB
SQL for checking.
"""
