"""Structured Streaming runners and the streaming versions of the stateful jobs."""
