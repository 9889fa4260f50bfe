"""Whole jobs: the batch layer and the ready-to-run jobs over a table folder."""
