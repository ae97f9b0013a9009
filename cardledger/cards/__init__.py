"""Card-level processing of expired cards: validation, sweep balances, sampling, cardholder grouping and export."""
