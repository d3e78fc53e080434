"""Business queries, KPIs, reports and whole jobs over the clean tables."""
