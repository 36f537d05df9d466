"""DataFrame transformations that are independent of data sources and sinks."""
