"""Customer features, the k-means model, scoring and model diagnostics."""
