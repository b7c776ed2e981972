"""Runnable jobs.

Each job takes a SparkSession and the folder holding the warehouse feeds
(one Parquet dataset per feed, see ``finlens.sources``), runs the operators
and returns the result as a lazy DataFrame. Jobs with a load step also write
their output tables under ``finlens.session.output_root``.
"""
