"""Structured Streaming jobs: health over a capture stream, trade ingest and spikes."""
