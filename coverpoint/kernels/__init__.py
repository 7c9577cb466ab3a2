"""NumPy kernels that run inside Spark tasks. Calling operators check the group sizes first."""
