"""The persisted warehouse: layers, full loads, gold views, star schema export and audit log."""
