"""Graph analyses of payments between addresses and calls to contracts."""
