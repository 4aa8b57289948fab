"""Column-expression building blocks: time buckets, clipping, reproducible
random numbers, the site-key codec and the physical formulas."""
