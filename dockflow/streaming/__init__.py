"""Structured Streaming: landed files to the raw table, raw table to the event log."""
