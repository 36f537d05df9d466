"""Footfall relates museum attendance to city population with Apache Spark.

It parses stored wiki pages into cleaned listings, enriches them with city populations, loads deduplicated
cities and museums into a warehouse, and trains and evaluates regression models on that data.
"""

__version__ = "0.1.0"
