"""NumPy kernels that process a single batch or shard. Spark handles the partitioning."""
