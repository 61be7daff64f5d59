"""Readers for input tables, drop folders and workbooks."""
