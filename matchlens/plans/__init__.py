"""End-to-end reports and the incremental load."""
