"""Jobs that write tables: staging, loading, publishing, incremental merges, and exports for users and downstream systems."""
