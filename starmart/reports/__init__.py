"""Reports on customers, products and sales."""
