"""Output sinks: scratch tables, versioned tables and CSV files on any Hadoop-compatible file system."""
