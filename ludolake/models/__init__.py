"""The data model: normalized tables, staging views and marts."""
