"""DataFrame-to-DataFrame transformations.

Most take trips in the common schema produced by :func:`curbline.operators.trips.normalize_trips`,
so they work for any feed. They reduce trips with a partial aggregation before the first shuffle.
Joins and windows run afterwards, when the row count is bounded by the number of periods and zones.
"""
