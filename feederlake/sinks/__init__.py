"""Writers: CSV reports, GeoJSON exports and versioned publications."""
