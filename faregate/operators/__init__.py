"""DataFrame-to-DataFrame operators: normalize, clean, profile, star, analytics."""
