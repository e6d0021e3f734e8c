"""Readers for landed feed lines, lookups and the calendar."""

from payerlake.sources.landed import FEEDS, LANDED_SCHEMA, Landing, read_landed
from payerlake.sources.loader import file_fingerprints, load_feed, load_feeds, refused_loads

__all__ = [
    "FEEDS",
    "LANDED_SCHEMA",
    "Landing",
    "file_fingerprints",
    "load_feed",
    "load_feeds",
    "read_landed",
    "refused_loads",
]
