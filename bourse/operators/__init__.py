"""DataFrame-to-DataFrame transformations: cleaning, yearly statistics, reports."""
