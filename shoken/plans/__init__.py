"""Query plans: the Silver, Gold, quality, history, text and model jobs of the chain.

Every job has a DataFrame-level builder (DataFrames in, DataFrame out) and a
runner of `(spark, root, ...)` that reads the source tables under `root`.
"""
