"""Plans that compose operators: the model graph, ready-to-run jobs, the
batch build, incremental loads and refreshes, and the dashboard refresh."""
