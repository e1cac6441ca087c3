"""Reading warehouse tables and workbooks, and writing versioned tables."""
