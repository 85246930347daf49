"""Training, tuning, scoring and evaluation of rating models."""
