"""Monthly breakage report: populate its tables, then build and write its sheets and payables."""
