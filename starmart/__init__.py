"""starmart: a Spark-native sales star warehouse.

Turns order-management extracts into a sales star schema (six dimensions, one
fact per order line), keeps it current from change feeds in batch or as a
stream, checks keys and domains before writing, and reports sales.

Subpackages:

* ``sources``   - reading the source extracts and change feeds with declared schemas
* ``functions`` - column expressions (calendar parts, names, measures)
* ``operators`` - DataFrame -> DataFrame building blocks (keys, dimensions,
                  facts, re-keying, change merging, checks, reports)
* ``plans``     - multi-table jobs that write the warehouse (load, refresh)
* ``streaming`` - Structured Streaming jobs over the change feeds
* ``jobs``      - one function per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
