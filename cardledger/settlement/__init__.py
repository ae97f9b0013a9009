"""Company settlement: breakage shares, carried-forward balances and report ownership."""
