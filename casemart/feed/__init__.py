"""Processing of the paginated JSON feed: parsing, watermarks and pull completeness checks."""
