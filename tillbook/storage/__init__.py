"""Storage for job results: shared scratch space, published folders and incrementally updated tables."""
