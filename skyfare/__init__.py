"""skyfare: a Spark-native weekend-fare deal finder.

The package turns a route list into dated fare requests, lands and validates
the fare service's JSON answers, loads them into a fact table partitioned by
pull date (in batch or as a stream), scores each route's latest fare against
its own history, and serves every subscriber the best deals of their home
airport. It also carries the small table jobs that sit beside the fare work:
CSV and JDBC loading, a most-rated-titles report, line counts, sampling and
row ids.

Everything is written as DataFrame and Structured Streaming transformations so
that Catalyst plans the work and executors run it; nothing loops over rows on
the Spark driver.
"""

__version__ = "0.1.0"
