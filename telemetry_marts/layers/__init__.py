"""Bronze, silver and gold table definitions as pure DataFrame transformations."""
