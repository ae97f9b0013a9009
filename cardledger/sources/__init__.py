"""Data sources for jobs: warehouse tables, external databases, temporary views and CSV files."""
