"""Load and incrementally update the two typed warehouse tables and their summary tables."""
