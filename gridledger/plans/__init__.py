"""Plans: the curated data model, sinks and the three batch jobs."""
