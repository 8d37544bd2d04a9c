"""DataFrame -> DataFrame operators of the cleaning, forecasting and export jobs."""
