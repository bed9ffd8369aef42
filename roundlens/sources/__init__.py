"""Declared schemas, table scans, CSV hand-off and work folders."""
