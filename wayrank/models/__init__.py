"""Multiclass learners, the models they produce, and model selection."""
