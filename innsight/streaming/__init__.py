"""Structured Streaming form of the daily snapshot."""
