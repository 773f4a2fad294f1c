"""DataFrame-in, DataFrame-out operators, grouped by the question they answer."""
