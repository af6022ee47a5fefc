"""Built-in queries over a directory of review tables, each a function of ``(spark, data_dir)``.

The tables are described in ``termsieve.sources.tables``. Queries that run a file-based or
streaming job first export their table to the shared directory and write the job's output there.

Where a result can be expressed in plain SQL, a constant next to the query holds the reference SQL
in DuckDB's dialect. It favors clarity over scalability, and the tests compare the query against it.
"""
