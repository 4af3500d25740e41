"""End-to-end jobs composed from the sources, operators, models and streams.

`jobs` contains the batch entry points that take a target directory. Each subpackage has a `queries`
module of functions `(spark, data_dir) -> DataFrame` that read a directory of input tables. Queries
that write tables or run streams use a new directory under `spark.checkpoint.dir` and return the
written data. Equivalent SQL is stored alongside the queries; see `sql`.
"""
