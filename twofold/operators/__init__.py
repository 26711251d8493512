"""DataFrame operators: cleaning, profiling, splitting, encoding and evaluation."""
