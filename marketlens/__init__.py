"""Marketing analytics on Spark.

Turns landed shop, advertising, web-analytics and search extracts into typed
tables and computes attribution, return on ad spend, funnels, product profit,
monthly KPIs, alerts and spend-proposal checks as lazy DataFrame functions.

Layout:

* ``functions`` -- column expressions shared by every job (safe ratios,
  lenient casts, campaign-tag parsing, channel rules).
* ``sources`` -- explicit schemas, the extract reader and the table writers.
* ``operators`` -- reusable relational building blocks (latest row per key,
  ranked top-k, size-checked broadcast joins).
* ``plans`` -- the jobs themselves, one function per result table.
* ``streaming`` -- Structured Streaming versions of the recurring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
