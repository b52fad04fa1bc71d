"""DataFrame-to-DataFrame operators of the card price workload."""
