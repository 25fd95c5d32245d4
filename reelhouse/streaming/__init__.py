"""Structured Streaming jobs: the sales fact, store revenue and the film_text mirror."""
