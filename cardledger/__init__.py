"""Breakage reporting for prepaid cards on Apache Spark.

*Load* is the amount funded onto a card and *breakage* is its remaining balance at expiration. A *client* is an
account at the card processor and a *program* is a (client, subprogram) pair. A *company* owns
revenue-share *reports* and is paid a share of the breakage of the clients they list.
"""

__version__ = "0.1.0"
