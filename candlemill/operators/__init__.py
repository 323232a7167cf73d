"""DataFrame transformations for the load pipeline, with no I/O. Stateless ones also accept streaming DataFrames."""
