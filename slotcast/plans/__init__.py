"""End-to-end jobs composed from the operators: features, model training and submission."""
