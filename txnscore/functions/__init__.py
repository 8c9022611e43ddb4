"""Column expressions shared by the jobs: parsing, scoring, statistics and quantiles."""
