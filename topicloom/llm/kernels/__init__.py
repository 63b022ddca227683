"""NumPy kernels that process bounded batches and groups within a Spark task."""
