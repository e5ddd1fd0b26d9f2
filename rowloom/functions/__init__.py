"""Column expressions and NumPy kernels that operate on a single record or batch."""
