"""Column-level functions: vector layout, numeric cleaning, metadata and text embedding."""
