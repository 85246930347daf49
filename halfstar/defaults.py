"""Default study settings. Each can be overridden through function arguments."""

# Fraction of rows held out by each of the two nested splits, and the seed for all splitting and sampling.
HOLDOUT_FRACTION = 0.1
SEED = 1

# Regularization penalties for the grid search (0, 0.5, ..., 10), and the default used without tuning.
PENALTY_GRID = tuple(step / 2 for step in range(21))
PENALTY = 5.0

# Plot settings: bins per histogram, rating count for a high-support group, users and movies per sample,
# and entries per top-N list.
NUM_BINS = 30
HIGH_SUPPORT_THRESHOLD = 100
SAMPLE_SIZE = 100
TOP_N = 10
