"""Column expressions, day ranges and the numeric kernels that run inside tasks."""
