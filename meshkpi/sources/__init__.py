"""Reading and writing the job's tables: raw responses, staging, KPI tables."""
