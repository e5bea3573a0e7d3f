"""Reading raw tables and files; writing result and versioned tables."""
