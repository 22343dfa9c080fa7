"""Models fitted on the passages: topic classification, score imputation and speaker-adjusted trends."""
