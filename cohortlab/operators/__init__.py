"""DataFrame-to-DataFrame operators: cohorts, statistics, features, models,
scoring and evaluation."""
