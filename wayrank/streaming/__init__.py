"""Structured Streaming entry points. All queries resume from their checkpoints on restart."""
