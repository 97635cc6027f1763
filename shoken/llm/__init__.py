"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and a job
`(spark, root) -> DataFrame` that applies it to the tables under `root`. Shared
conventions: a NULL text counts as empty unless a docstring says otherwise, new
columns replace input columns of the same name, and repeated rows are treated
row by row.
"""
