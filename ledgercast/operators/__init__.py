"""DataFrame-to-DataFrame operators over the ledger and its lookup tables."""
