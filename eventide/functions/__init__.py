"""Column expressions shared by the jobs: text rules, ISO-8601 instants and aligned windows, placeholder scores."""
