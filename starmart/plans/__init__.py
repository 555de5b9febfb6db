"""Multi-table jobs that write the warehouse: initial load and incremental refresh."""
