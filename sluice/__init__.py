"""sluice: incremental ingestion and stream processing on Spark.

The library reads growing tables in key slices, remembers how far it has
read, fetches new and changed rows with their related rows and merges them
into targets. It also keeps batch and streaming word counts, decodes and
replays message logs, and offers table-scale ordering, set, hierarchy and
Bloom-filter operators. Everything is expressed with DataFrames, Spark SQL
and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
