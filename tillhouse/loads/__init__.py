"""Jobs that write tables: imports, the warehouse build, merges and published reports."""
