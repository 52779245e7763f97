"""Enrollment-specific plans: dimensions, curation, reports and data-quality checks."""
