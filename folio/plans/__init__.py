"""Run plans: the workspace of committed step outputs and the daily sync."""
