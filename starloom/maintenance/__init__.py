"""Maintenance jobs outside the main load: history repair, upserts, reloads and exports."""
