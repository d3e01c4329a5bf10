"""Preconfigured queries over a directory of marketplace tables, each a function of `(spark, data_dir)`.

They set the rules, dates and thresholds that the rest of the library takes as parameters. Any writes
go to a scratch warehouse under `spark.checkpoint.dir`; the input directory is never modified.
"""
