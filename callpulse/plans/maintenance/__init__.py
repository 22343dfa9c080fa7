"""Write jobs for ingestion, corrections, aggregation and publishing. Each can be safely interrupted and rerun."""
