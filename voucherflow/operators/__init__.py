"""DataFrame-to-DataFrame operators: cleaning, customer model, reports, quality."""
