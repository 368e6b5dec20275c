"""Read warehouse tables and write results to storage that survives executor loss."""
