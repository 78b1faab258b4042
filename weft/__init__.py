"""weft: search-log, sales, text, geo, matrix and stream analytics on Spark.

Every job is written with the DataFrame API so that Catalyst plans it and
the work scales with the cluster.  The package is laid out by role:

* ``weft.functions`` - Column expressions (parsing, validation, formatting).
* ``weft.sources``   - readers that turn raw line tables into typed rows,
  plus sinks (text reports, month folders, keyed tables, pair files).
* ``weft.operators`` - DataFrame-to-DataFrame operators.
* ``weft.plans``     - end-to-end jobs over a folder of input tables.
* ``weft.streaming`` - Structured Streaming jobs over the point stream.
"""

__version__ = "0.1.0"
