"""Column expressions shared by the jobs: feed cell parsers and exact measures."""
