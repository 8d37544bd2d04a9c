"""Readers for raw sales exports, the till feed, forecasting stage files and workbooks."""
