"""Product data model and product-specific transformations and reports."""
