"""Business reports on revenue, loans, customers and the catalogue."""
