"""Graph algorithms implemented as iterative joins and aggregations over an edge table with `src` and `dst` columns.

Only summary metrics are collected to the driver between iterations. Lineage is truncated by writing intermediate
results to shared storage.
"""
