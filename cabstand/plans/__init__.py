"""Batch jobs that load, correct and maintain stored tables. Reruns never duplicate a load."""
