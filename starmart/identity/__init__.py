"""Identity resolution: find customer records that belong to the same person."""
