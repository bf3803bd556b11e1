"""Reusable DataFrame operators: indicators, panels, statistics, models."""
