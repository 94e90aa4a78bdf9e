"""DataFrame-to-DataFrame building blocks of the settlement jobs."""
