"""Table operators: cleaning, linkage, panels, geocoding, warehouse and reports."""
