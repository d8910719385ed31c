"""Column functions: exact price arithmetic, dates and times, records, report lines."""
