"""Forecasting models fitted for every series at once.

Closed-form models (moving averages) are column expressions. Iterative
fits (ARIMA, the unit-root test, trend plus seasonality) run per series in
grouped pandas functions: one series is small (one value per day), while
the number of series carries the scale. Boosted trees are one MLlib model
pooled over all series.
"""
