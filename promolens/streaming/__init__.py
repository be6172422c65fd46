"""Structured Streaming intake and live totals of the report logs."""
