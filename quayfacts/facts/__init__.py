"""DataFrame transformations that build the fact tables and their intermediate results."""
