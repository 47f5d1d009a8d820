"""Reports on customers, craftsmen, products and orders, computed from the warehouse."""
