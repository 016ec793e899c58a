"""Structured Streaming jobs that update tables between batch loads. Late data is never dropped."""
