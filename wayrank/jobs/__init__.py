"""Batch job entry points. Each job reads its input paths, publishes outputs and reports on them."""
