"""Reusable DataFrame operators: latest-per-key, ranking, calendar windows, hierarchy filters."""
