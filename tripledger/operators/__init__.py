"""DataFrame-to-DataFrame operators: reports, dashboard figures, listings, billing and changes."""
