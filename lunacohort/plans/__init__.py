"""Named jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` is a folder holding the delivered tables as
``<name>.parquet``. Nothing is collected; callers write or show the result.
"""
