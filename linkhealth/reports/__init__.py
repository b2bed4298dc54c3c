"""Read-only reports for job operators and downstream consumers of the repairs."""
