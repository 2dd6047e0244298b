"""DataFrame transformations. Operators may checkpoint, but jobs are responsible for writing results."""
