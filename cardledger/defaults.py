"""Fixed default dates that keep the results of the predefined queries reproducible.

The jobs themselves default to the current date and time.
"""

from datetime import date, datetime

from cardledger.functions.periods import Period

RUN_DATE = date(2020, 4, 15)
CLOSE_DATE = date(2020, 3, 15)
PERIOD = Period.for_run_date(RUN_DATE)
REPORT_TIMESTAMP = datetime(2020, 4, 15)
MIGRATION_TIMESTAMP = datetime(2020, 4, 15, 6, 30)
