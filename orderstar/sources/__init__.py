"""Table readers, the star warehouse layout and order topics."""
