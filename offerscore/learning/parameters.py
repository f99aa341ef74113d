"""Fixed hyperparameters shared by all k-means fits."""

# Random seed for centroid initialisation, and the stopping criteria: no centroid moves farther
# than the tolerance, or the iteration limit is reached.
SEED = 1
TOLERANCE = 0.01
MAX_ITERATIONS = 10_000
