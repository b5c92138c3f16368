"""Storage layer: tables with idempotent writes. None of them deletes stored data."""
