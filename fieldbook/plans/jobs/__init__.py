"""Job table pipelines: pricing and loading exported jobs, table maintenance and reporting."""
