"""End-to-end plans (training, scoring, table builds) and the jobs that run them on tables."""
