"""DataFrame-to-DataFrame operators, grouped by model layer."""
