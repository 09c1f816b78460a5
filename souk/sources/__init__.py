"""Reading the raw marketplace tables and publishing versioned outputs."""
