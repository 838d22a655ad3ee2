"""Business reports on customers, revenue and claims."""
