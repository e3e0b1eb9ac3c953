"""Sources and sinks for the jobs: crawl snapshots, versioned tables, dictionaries and scratch space."""
