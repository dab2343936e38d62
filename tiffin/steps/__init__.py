"""Queries that run each model transformation in isolation and show its input alongside its output.

Use them to see how a single rule affects the full dataset when debugging a gold metric or changing the rule. Each takes
a session and an input directory, and reuses the models' own code, so it can't drift from them.
"""
