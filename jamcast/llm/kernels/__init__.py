"""NumPy and Arrow kernels for the text operators. Each processes a bounded slice of the data."""
