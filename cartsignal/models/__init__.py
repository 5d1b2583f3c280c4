"""Training, scoring, gating and staging of boosted-tree purchase models."""
