"""Structured Streaming jobs that update stored tables as files arrive.

No job sets a watermark: listings can arrive weeks late or be future-dated, and none may be dropped.
"""
