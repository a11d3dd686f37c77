"""Data quality checks for key violations, invalid values and totals that do not reconcile."""
