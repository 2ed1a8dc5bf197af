"""Statistical tests and distance metrics for detecting drift between training and production data."""
