"""Feature preprocessing, Spark ML classifiers and hyperparameter sweeps."""
