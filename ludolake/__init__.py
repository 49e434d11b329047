"""Spark jobs that build analytical marts from a paginated game catalog API."""

__version__ = "0.1.0"
