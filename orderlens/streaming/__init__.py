"""Structured Streaming jobs: file ingestion of raw orders and a running
daily operations table."""

from orderlens.streaming.events import stream_site_events
from orderlens.streaming.orders import stream_daily_operations, stream_load_orders

__all__ = ["stream_daily_operations", "stream_load_orders", "stream_site_events"]
