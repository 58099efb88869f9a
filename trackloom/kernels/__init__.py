"""NumPy kernels that a Spark task applies to one block of rows."""
