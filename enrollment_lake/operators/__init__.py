"""Generic DataFrame operators: lookups, summaries, versions and sampling."""
