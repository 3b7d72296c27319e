"""Query plans of the supply-chain layers, each a function of (spark, raw folder)."""
