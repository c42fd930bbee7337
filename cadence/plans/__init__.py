"""Table builders, jobs and reports, grouped by the layout they produce."""
