"""Read-only reports on feeds, loads and stored orders."""
