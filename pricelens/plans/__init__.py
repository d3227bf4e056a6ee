"""End-to-end jobs, each a DataFrame plan from stored tables to a result or a written layer."""
