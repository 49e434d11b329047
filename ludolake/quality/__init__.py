"""Data tests and audits of the warehouse, the raw zone and the fetch log."""
