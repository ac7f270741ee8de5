"""Structured Streaming jobs: reports arrive continuously and are applied per micro-batch."""
