"""DataFrame -> DataFrame operators: profiling, cleaning, validation, text,
classification, ranking, reports, change feed, labels, sketches and models."""
