"""Complete jobs: batch recommendation, warehouse maintenance, daily refresh."""
