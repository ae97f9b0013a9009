"""Data quality checks to run before statements are sent: integrity, reconciliation and outlier detection."""
