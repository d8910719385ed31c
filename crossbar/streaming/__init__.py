"""Signals on Structured Streaming: table replay, watermarked windows, keyed state, file folders."""
