"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame."""
