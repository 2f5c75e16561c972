"""DataFrame operators: line rules, readings, profile aggregation, reports,
audits and analyses."""
