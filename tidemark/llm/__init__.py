"""Operators and jobs that prepare text corpora for model training."""
