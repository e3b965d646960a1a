"""Readers for trip files, zone files and prepared dataset folders."""
