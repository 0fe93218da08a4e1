"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs whose purpose includes writing (exports, quarantine tables, models)
write below a fresh folder under ``spark.checkpoint.dir`` unless an
``out_dir`` is given, and return the table they wrote.
"""
