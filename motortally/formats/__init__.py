"""The ``drop_folder`` and ``xlsx`` Spark data sources, and a writer for sparse Parquet tables.

Call ``registry.register_formats`` once, then use them through ``spark.read.format(...)``,
``spark.readStream.format(...)`` and ``df.write.format(...)``. They run in Python workers and
access files through ``pyarrow.fs``.
"""
