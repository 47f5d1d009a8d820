"""Multi-job pipelines: the nightly run, and simulations of repeated or interrupted loads."""
