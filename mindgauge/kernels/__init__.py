"""NumPy kernels that operate on a block of rows or on aggregates computed by Spark."""
