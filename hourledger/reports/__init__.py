"""Reports and metrics for the work and staff dashboards."""
