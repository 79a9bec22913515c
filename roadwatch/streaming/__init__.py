"""The reports as Structured Streaming queries over arriving files."""
