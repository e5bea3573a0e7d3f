"""Reusable DataFrame operators: tokens, ranking, upsert, graph iterations."""
