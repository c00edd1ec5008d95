"""Models for scoring, estimation and record linkage beyond exact id matches."""
