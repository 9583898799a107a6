"""The named analyses (functions of enriched trips) and the jobs that run them over a data folder."""
