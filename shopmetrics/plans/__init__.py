"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``. Jobs that keep state
(rollup store, history table, saved models, stream checkpoints) put it in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""
