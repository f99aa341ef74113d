"""Structured Streaming jobs that keep tables up to date between the daily runs.

None of them uses a watermark. Device clocks can run ahead and loads are replayed days later, so a
watermark would drop valid events and make the results depend on micro-batch boundaries.
"""
