"""I/O for input tables, rule sheets, workbooks and materialized stages."""
