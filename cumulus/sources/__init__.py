"""Readers for the report feed, the uploaded CSV lines and the population dimensions."""
