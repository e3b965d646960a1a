"""Standalone steps for exploring a dataset and setting up its tables manually."""
