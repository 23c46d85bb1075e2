"""Training, tracking, evaluation and inference for the damage classifier."""
