"""DataFrame transformations, independent of paths and storage.

Tables may be heavily skewed towards a single member, session or booking. The operators therefore
aggregate first, using Spark's partial aggregation before the shuffle, and apply joins or window
functions to the bounded result. Where row-level detail is required, rows are joined to a plain
table so that adaptive query execution (AQE) can split skewed partitions.
"""
