"""shelfscope: Spark jobs that turn a game store's crawled pages and item
collection into clean warehouse tables, segments and dashboard reports.

Modules:
  functions   Column -> Column cleaning rules (prices, dates, reviews, CPUs, ...)
  operators   DataFrame -> DataFrame building blocks (cleaning, keys, views, ML)
  sources     table scans, feed-file readers and sinks
  plans       end-to-end jobs that read the catalog tables from a folder
  streaming   Structured Streaming versions of the ingest and merge jobs
"""

__version__ = "0.1.0"
