"""Boosted-tree position models on MLlib: training tables, fits, tuning, scoring, SHAP."""
