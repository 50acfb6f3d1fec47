"""DataFrame -> DataFrame operators: build, normalise, report blocks, alerts, checks."""
