"""The jobs: staging, marts, refreshes, ingest runs, monitoring and quality reports."""
