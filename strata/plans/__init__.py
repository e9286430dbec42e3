"""The retail pipeline: bronze, silver and gold layers, reports and jobs."""
