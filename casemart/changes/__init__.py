"""Case change history, which an upserted table does not retain."""
