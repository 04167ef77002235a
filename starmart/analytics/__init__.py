"""Customer, product and basket analytics, computed exactly or from mergeable sketches."""
