"""Schema discovery for free-form properties, their column names and the path vocabulary."""
