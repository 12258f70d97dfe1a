"""Jobs: each reads the tables it needs from a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet``
per table. Jobs that also write side tables (quarantines, reports, stored tables) put
them in a fresh folder below the session's ``spark.checkpoint.dir``.
"""
