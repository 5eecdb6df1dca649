"""Readers for the fetched feeds, the source configuration and failed task attempts."""

from tideline.sources.feeds import (
    ATTEMPT_SCHEMA,
    FEED_SCHEMA,
    FEEDS,
    SPEC_SCHEMA,
    SourceSpec,
    load_specs,
    read_attempts,
    read_feed,
    read_feeds,
    read_specs,
    stream_attempts,
    stream_feed,
)

__all__ = [
    "ATTEMPT_SCHEMA",
    "FEED_SCHEMA",
    "FEEDS",
    "SPEC_SCHEMA",
    "SourceSpec",
    "load_specs",
    "read_attempts",
    "read_feed",
    "read_feeds",
    "read_specs",
    "stream_attempts",
    "stream_feed",
]
