"""DataFrame-to-DataFrame operators: cleaning, aggregates, reports, profiles."""
