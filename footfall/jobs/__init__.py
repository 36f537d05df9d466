"""End-to-end batch jobs. Each takes its paths as arguments and reports its results."""
