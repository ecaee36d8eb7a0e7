"""DataFrame -> DataFrame operators: contracts, labels, temporal joins, features,
scoring, evaluation, sampling, learning, triage and monitoring."""
