"""demandlens: retail demand analytics on Spark.

Turns messy sales exports into one audited transaction table, builds gap-free
daily demand series, forecasts them and flags unusual days using only earlier
days, and publishes a validated star schema with KPIs and a model scorecard.
Every step is a DataFrame -> DataFrame function so that Catalyst plans the
whole job; Python runs only inside grouped Pandas functions for the models.
"""

__version__ = "0.1.0"
