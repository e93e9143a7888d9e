"""Plans: the flattening pipeline, the daily and append jobs, and the reports built on them."""
