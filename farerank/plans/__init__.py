"""Multi-step pipelines that chain operators and learners, from reading raw offers to writing the ranking."""
