"""The play log: cleaning, user-track behaviour and listening reports."""
