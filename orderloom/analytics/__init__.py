"""Reports and marts built on the data model. Each job takes a data directory for ``plans.tables.open_tables``."""
