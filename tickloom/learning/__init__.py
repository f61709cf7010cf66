"""Models trained on the trade tape. Each is fit on aggregates, never on individual trades."""
