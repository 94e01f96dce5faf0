"""Structured Streaming over the posting topic (see :mod:`hirescope.streaming.ingest`)."""

__all__ = [
]
