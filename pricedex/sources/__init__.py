"""Table schemas, readers and writers for the warehouse and the landed exports."""
