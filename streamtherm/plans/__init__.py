"""End-to-end jobs: one function per named query, each taking ``(spark, root)``.

``root`` is the folder holding the program's Parquet tables.  Every job reads
the tables it needs, runs the operators and returns a lazy DataFrame; jobs
that also write files put them in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``), shared by all executors.
"""
