"""DataFrame-to-DataFrame building blocks: bridges, counts, checks, order statistics."""
