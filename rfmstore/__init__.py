"""Customer analytics on Spark: clean invoice lines, build recency / frequency /
monetary and basket features per customer, score customers into quintiles and
segments, keep dated feature snapshots, and answer lookup and ranking requests.

Every operation is a lazy DataFrame transformation built from Spark's own
functions; the only actions are the few places where a plan needs a scalar
(the default snapshot time, a table's row count) or must cut its lineage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
