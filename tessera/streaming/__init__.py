"""Structured Streaming jobs: contest sales, daily generation, live token counts, payment upserts."""
