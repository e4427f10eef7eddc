"""Scans of the catalog tables, feed-file readers and sinks."""
