"""Operational source data for the warehouse: current tables and snapshots from earlier loads."""
