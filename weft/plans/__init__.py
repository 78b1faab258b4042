"""End-to-end jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the Parquet
input tables, and returns the job's result as a DataFrame.  Jobs with side
outputs (quarantined lines, reports, keyed tables) write them under a new
run folder inside the session's shared folder (``spark.checkpoint.dir``)
unless an output folder is given, and return results read back from what
they wrote, so the work is not computed twice.
"""
