"""The star schema: three dimensions, the order fact table, and the jobs that load them."""
