"""DataFrame operators: scans, windows, alerts, aggregates, routing and layouts."""
