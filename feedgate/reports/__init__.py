"""Read-only reports on the warehouse layers and logs."""
