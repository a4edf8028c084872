"""DataFrame transformations that clean, validate, merge and aggregate orders."""
