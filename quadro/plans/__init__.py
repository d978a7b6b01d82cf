"""Jobs: compositions of sources and operators, each a function of (spark, root).

``root`` is the folder that holds the stored tables as ``<name>.parquet``.
Jobs that write tables do so under the session's shared folder
(``spark.checkpoint.dir``).
"""
