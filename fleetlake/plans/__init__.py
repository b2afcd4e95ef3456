"""Plans: how the operators compose into the fleet model and its jobs."""
