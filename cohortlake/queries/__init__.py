"""High-level entry points. Each takes a SparkSession and an export directory and returns a DataFrame.

Reports also accept the output directory of a refresh, in which case they read the published tables. For raw exports,
they share one lazily built set of conformed tables. Jobs write under ``output``, defaulting to the scratch directory.
``sql/`` contains reference SQL implementations of most entry points.
"""
