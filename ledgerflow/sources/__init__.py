"""Sources: table scans and landed workbooks."""
