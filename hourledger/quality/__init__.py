"""Data quality checks for raw inputs and warehouse tables."""
