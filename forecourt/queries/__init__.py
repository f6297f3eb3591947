"""Entry points of the form ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables described in ``forecourt.sources.tables``. Jobs that write output
accept ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
