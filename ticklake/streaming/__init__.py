"""Structured Streaming jobs. None uses a watermark, because late-arriving ticks must never be dropped."""
