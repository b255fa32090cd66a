"""Forecasts, scores and groupings that are learnt from the sales. Entry points take a session and a location."""
