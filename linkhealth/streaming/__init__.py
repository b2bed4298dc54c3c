"""Structured Streaming jobs that keep tables up to date between weekly runs.

No job uses a watermark: crawl and probe rows arrive weeks late and must still be processed. Results
are independent of arrival order and micro-batch boundaries.
"""
