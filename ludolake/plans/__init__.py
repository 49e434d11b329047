"""Batch jobs: pipeline stages and the flows that orchestrate them."""
