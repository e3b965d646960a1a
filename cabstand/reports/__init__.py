"""Reports on demand, revenue, tips and routes. Trips are not deduplicated."""
