"""DataFrame operators: profiles, record assembly, cleaning, reports and similarity search."""
