"""DataFrame -> DataFrame operators: cleaning, aggregation, ranking, scoring, serving."""
