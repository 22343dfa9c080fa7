"""Detail tables and quarterly trend reports, for a single request or a batch of requests."""
