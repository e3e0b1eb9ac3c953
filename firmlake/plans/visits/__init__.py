"""Measure and improve the listing coverage of visits and runs."""
