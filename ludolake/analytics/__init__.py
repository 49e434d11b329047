"""Analytical reports on the warehouse that supplement the five marts."""
