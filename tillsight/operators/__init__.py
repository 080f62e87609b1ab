"""DataFrame-to-DataFrame operators, grouped by report."""
