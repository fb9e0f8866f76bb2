"""Statistics on where customers live and how they move."""
