"""Table builders, reports, checks and jobs of the bronze and silver layers."""
