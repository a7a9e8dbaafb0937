"""Structured Streaming jobs: invoice lines and landed files as they arrive."""
