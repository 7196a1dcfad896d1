"""Models trained on the catalog or on ratings."""
