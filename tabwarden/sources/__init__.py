"""Read inputs and publish outputs on any file system that Spark can access."""
