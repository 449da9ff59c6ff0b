"""DataFrame-to-DataFrame operators of the incident-severity domain."""
