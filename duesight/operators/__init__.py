"""DataFrame operators: cleaning, consolidation, history, sampling, metrics."""
