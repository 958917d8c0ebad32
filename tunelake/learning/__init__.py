"""Models trained on event data. Each is evaluated against a simple baseline or on held-out data."""
