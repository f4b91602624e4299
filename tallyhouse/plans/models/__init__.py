"""Customer segments, risk scores, forecasts and recommendations."""
