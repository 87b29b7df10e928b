"""The warehouse jobs: staging, dimensions, facts, reports, quality checks and loads."""
