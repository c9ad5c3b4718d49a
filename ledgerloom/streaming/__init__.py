"""Resumable loads over sheet files as they land, with Structured Streaming."""
