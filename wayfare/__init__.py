"""wayfare: trip analytics on Spark.

Vehicle trips (a region, an origin and a destination point, a local trip time and
the datasource that reported it) are loaded from text feeds, kept in partitioned
Parquet layers, grouped into routes with a per-region k-means model and summarised
as weekly averages by region, route and bounding box.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
