SELECT * EXCLUDE (month_year) FROM (${payables_history}) WHERE month_year = 22020
