"""Structured Streaming: topic sources and sinks, stream scoring and trends."""
