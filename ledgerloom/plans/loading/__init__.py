"""Load responses and staged facts into the store or a database."""
