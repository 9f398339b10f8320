"""Named jobs over the event tables; each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder that holds one parquet file per table.
"""
