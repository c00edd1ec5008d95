"""Business logic for cleaning and reconciling the three film data sources."""
