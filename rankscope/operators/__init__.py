"""DataFrame-to-DataFrame operators: the data rules of each step, free of paths."""
