"""The track catalogue: cleaning, preference labels, audits and updates."""
