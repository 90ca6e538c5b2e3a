"""Readers: tables, CSV, topics, mailbox exports and web fetches."""
