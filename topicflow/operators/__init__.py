"""DataFrame operators: labels, sampling, features, classifiers and metrics."""
