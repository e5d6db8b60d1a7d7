"""DataFrame -> DataFrame operators and reports."""
