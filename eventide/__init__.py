"""eventide: event analytics on Spark.

Keyed and windowed aggregation, arrival-order watermarks and late data, window
and interval joins, top-N ranking, sequence matching, user functions and
connectors, plus ready-made jobs for clickstream, ad-fraud, login, order and
sensor feeds.  Everything is a ``DataFrame -> DataFrame`` function; the named
jobs in :mod:`eventide.plans` take ``(spark, root)`` where ``root`` is the
folder holding the input tables.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
