"""Training, persistence and inference for the feature transformer and models."""
