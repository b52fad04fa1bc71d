"""Model fitting and scoring with MLlib."""
