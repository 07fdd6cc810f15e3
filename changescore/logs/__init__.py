"""Parse, ship, repair and search container logs."""
