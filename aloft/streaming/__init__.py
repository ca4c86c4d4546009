"""Structured Streaming jobs: the fleet monitor, windowed status, alert delivery, landing and upserts."""
