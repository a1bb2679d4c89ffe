"""Structured Streaming jobs: keyed bar merges, score refresh and hourly bars from trades."""
