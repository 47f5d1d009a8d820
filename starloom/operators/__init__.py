"""Generic DataFrame operators, independent of the marketplace data model."""
