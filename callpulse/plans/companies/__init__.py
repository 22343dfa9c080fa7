"""Company-level analysis: classification, ranking, history, ticker lineage and peers."""
