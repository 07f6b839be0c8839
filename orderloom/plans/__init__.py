"""The warehouse model: bronze, silver and gold tables, the refresh that builds them, and their reports."""
