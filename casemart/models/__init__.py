"""Star schema models. Each module defines its tables and the transformations that build them."""
