"""Readers for the feeds, the raw JSON record stream and the job log, plus table sinks."""

from eventloom.sources.feeds import read_feed, read_feeds, read_table, stream_feed, stream_feeds
from eventloom.sources.sinks import drain, write_table

__all__ = ["read_feed", "read_feeds", "read_table", "stream_feed", "stream_feeds", "drain", "write_table"]
