"""Schema definitions and I/O for stored tables, CSV deliveries and report files."""
