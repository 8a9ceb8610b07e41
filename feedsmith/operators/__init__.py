"""DataFrame -> DataFrame transforms grouped by domain."""
