"""Writers for stored tables and workbooks."""
