"""Table schemas, typed scans and versioned snapshot writes."""
