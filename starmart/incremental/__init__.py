"""Incremental loads that apply CRM changes received since the last full refresh."""
