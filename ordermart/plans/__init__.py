"""Plans: the published tables and reports, composed from the operators."""
