"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory has plain SQL equivalents of the exact
(non-approximate) jobs.
"""
