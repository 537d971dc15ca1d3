"""Sources: typed table scans and the INSERT-dump load jobs."""
