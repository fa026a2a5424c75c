"""Reading the survey tables and reducing deliveries to current sheets."""
