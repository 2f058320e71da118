"""Jobs: each reads the input tables from a folder and returns a result DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters. Jobs that keep
tables or stream state write below the shared folder named by
``spark.checkpoint.dir`` unless an explicit location is passed.
"""
