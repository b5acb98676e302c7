"""DataFrame operators: features, statistics, detectors and clustering."""
