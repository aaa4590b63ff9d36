"""Batch jobs that build and maintain the data lake layers, from extraction to gold."""
