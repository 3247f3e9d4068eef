"""Reports over the conformed tables. Each takes a ``Star`` and returns a DataFrame without writing output."""
