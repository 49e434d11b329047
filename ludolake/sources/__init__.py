"""Data sources: the paginated API, JSON pages and table snapshots."""
