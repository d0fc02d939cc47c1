"""The clean fact kept current from the feeds read as streams."""

from switchyard.streaming.latest_calls import FEED_STREAM_SCHEMA, start_latest_calls

__all__ = ["FEED_STREAM_SCHEMA", "start_latest_calls"]
