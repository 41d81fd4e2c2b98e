"""DataFrame operators: sampling, encoding, scoring, top-k, metrics, names and training."""
