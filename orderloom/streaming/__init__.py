"""Structured Streaming jobs that incrementally update tables as raw files arrive.

The jobs use no watermarks, because late data must never be dropped. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
