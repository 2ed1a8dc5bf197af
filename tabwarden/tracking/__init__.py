"""Experiment tracking: training run history and run comparisons."""
