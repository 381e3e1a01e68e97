"""Structured Streaming consumers: topic to landing folder, topic archive, landing folder to bronze."""
