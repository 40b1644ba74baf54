"""DataFrame transformations. Row-wise transformations support both batch and streaming input."""
