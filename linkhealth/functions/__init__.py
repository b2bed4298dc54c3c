"""Reusable column expressions. Each business rule is defined once, in this package."""
