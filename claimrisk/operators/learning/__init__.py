"""Input preparation, training and evaluation for the fraud models."""
