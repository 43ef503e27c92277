"""Job definitions. Each job takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that depend on the run date or the directory layout also take ``settings``. Jobs that write output
also take ``output_dir``, which defaults to a new working folder under ``spark.checkpoint.dir``.
Input tables are never modified. Jobs that can be expressed in SQL have an equivalent query of the
same name in ``sql/``, and the tests check that both return the same result.
"""
