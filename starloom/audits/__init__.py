"""Read-only checks on the sources, the warehouse and the marts."""
