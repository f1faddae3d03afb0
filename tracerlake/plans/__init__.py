"""Query plans: reports, analytics, landing checks, validation and jobs."""
