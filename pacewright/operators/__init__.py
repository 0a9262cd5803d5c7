"""DataFrame transformations for pacing, model training and allocation."""
