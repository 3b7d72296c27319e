"""Sources: landed raw tables, uploaded CSV text and stored JSON API payloads."""
