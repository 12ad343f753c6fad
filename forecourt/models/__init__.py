"""Data splitting, feature encoding, and regression training, comparison, explanation and storage."""
