"""Models beyond the baselines: global MLlib models and lightweight per-series models."""
