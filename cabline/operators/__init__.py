"""DataFrame -> DataFrame operators: curation, profiling, reports and models."""
