"""DataFrame operators: cleaning, cohort windows, features, labels, ranking and metrics."""
