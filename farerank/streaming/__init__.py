"""Incremental jobs that keep stored tables up to date as offers and scores arrive."""
