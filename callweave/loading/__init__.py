"""Load landed calls into the raw, dialogue and enriched tables and keep them up to date."""
