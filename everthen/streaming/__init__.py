"""Structured Streaming jobs. They never drop late data and can be safely stopped and restarted."""
