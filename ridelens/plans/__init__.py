"""Plans: the ride analyses, each composed from reusable operators."""
