"""Feature tables and model work assembled from the operators."""
