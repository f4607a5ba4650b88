"""DataFrame-to-DataFrame operators: sampling, profiling, features, models, evaluation."""
