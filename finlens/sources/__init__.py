"""Feed schemas, readers and the raw-feed ingest job."""

from finlens.sources.schemas import FEED_DDL, FEEDS, feed_schema
from finlens.sources.tables import read_feed

__all__ = ["FEED_DDL", "FEEDS", "feed_schema", "read_feed"]
