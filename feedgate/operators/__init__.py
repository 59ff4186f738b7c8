"""DataFrame transformations that work for any declared feed."""
