"""Prepare, train, evaluate and monitor tabular classifiers with Spark."""
