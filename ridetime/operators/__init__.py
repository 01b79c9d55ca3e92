"""DataFrame-to-DataFrame transformations. None of them reads or publishes a table."""
