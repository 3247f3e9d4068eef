"""Clustering and prediction models. Fitting runs as a few Spark aggregations; only parameters reach the driver."""
