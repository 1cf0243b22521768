"""DataFrame operators: relational, panel, profiling, cleaning, sampling, models, evaluation, explanation."""
