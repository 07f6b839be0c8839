"""Change data capture (CDC) jobs on the order change log: incremental table updates and history tracking."""
