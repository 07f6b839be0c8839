"""Order analytics for an online marketplace: builds a star schema and reports from raw exports."""
