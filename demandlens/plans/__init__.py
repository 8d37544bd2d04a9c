"""Composite jobs (cleaning stage, backtest, star schema, publication) and
the named queries that run them over a folder of tables."""
