"""Named jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` is a folder holding the source extracts and change feeds as
Parquet tables named ``<table>.parquet``.  Jobs that write the warehouse do
so below the session's shared folder (``spark.checkpoint.dir``) and return a
summary of what they wrote.
"""
