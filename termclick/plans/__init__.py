"""Whole jobs and entry points that run on stored tables."""
