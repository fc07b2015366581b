"""Hotel revenue analytics on Spark.

Turns property-management exports, daily room capacity and competitor rate
shops into staging and fact tables, daily KPIs, booking pace, market
statistics and rule-based price suggestions, as composable DataFrame
operators.
"""

__version__ = "0.1.0"
