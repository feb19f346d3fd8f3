"""Read and publish tables, and parse landed payloads and pages into typed rows."""
