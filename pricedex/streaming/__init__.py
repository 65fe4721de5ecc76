"""Structured Streaming refresh of the warehouse from landed export lines."""
