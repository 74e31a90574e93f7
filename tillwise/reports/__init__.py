"""A run's results document and the reports generated from it."""
