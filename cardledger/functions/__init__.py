"""Column expressions and schema helpers for periods, dates, money and text. None depends on the session time zone."""
