"""Whole jobs: preparation, model runs, reports and reusable table builds."""
