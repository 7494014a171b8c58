"""DataFrame -> DataFrame operators: cleaning, ranking, reports, merging."""
