"""Operators for preparing language-model training text at corpus scale.

Every operator takes DataFrames and returns DataFrames; Spark partitions and
shuffles the rows, and per-partition work runs on Arrow batches inside tasks.
``jobs`` holds the ready-made queries ``(spark, data_dir) -> DataFrame``.
"""
