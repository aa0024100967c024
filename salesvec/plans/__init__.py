"""End-to-end jobs: the five vector jobs, the full refresh and the runnable queries."""
