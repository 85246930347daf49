"""DataFrame transformations that are independent of models and storage layouts."""
