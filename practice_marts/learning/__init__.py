"""Models trained on sessions: churn, durations, segments, recommendations, forecasts, outliers."""
