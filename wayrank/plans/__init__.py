"""Feature pipelines that combine operators to build each model's input."""
