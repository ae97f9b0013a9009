"""Breakage analytics beyond the monthly report: by order, client, cohort, region and time."""
