"""Card spending models, used to accrue breakage before actuals are available."""
