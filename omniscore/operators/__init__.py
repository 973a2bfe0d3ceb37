"""DataFrame steps shared by the jobs."""
