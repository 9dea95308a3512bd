"""DataFrame-to-DataFrame operators: cleaning, counting, ranks, profiling, models."""
