"""Ready-to-run jobs over a data set folder.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the source tables (``<root>/<table>.parquet``). Jobs that
write tables put them in a fresh run folder under the session's shared
checkpoint folder and return the written result read back.
"""
