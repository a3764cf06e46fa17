"""Small, single-purpose jobs that analysts use to spot-check a data load."""
