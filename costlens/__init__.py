"""costlens: cloud cost analytics on Spark.

Cost snapshots (the day-to-date cost of one resource at one poll minute) flow
from saved API responses, a message topic or a landing folder into a bronze
layer, are refined into silver (typed, parsed, active/inactive status, percent
change, closing rows for resources that stopped reporting) and gold (trend
label and a linear next-cost forecast per resource), are modelled as a star
schema (resource dimension and cost fact) and are reported as daily, per-group
and per-resource totals.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the whole job; I/O sits at the edges in
``costlens.sources`` and ``costlens.streaming``.
"""

__all__ = ["schemas", "session"]
