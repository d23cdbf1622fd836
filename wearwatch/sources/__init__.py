"""I/O for tables, workbooks, upserts and scratch storage."""
