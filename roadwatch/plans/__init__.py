"""Whole jobs: the three-report batch job, and every report run over a folder of tables."""
