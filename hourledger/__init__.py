"""A timesheet warehouse on Spark that turns spreadsheet forms into standard hours, staff history and reports."""

__version__ = "0.1.0"
