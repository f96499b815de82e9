"""End-to-end jobs: threshold runs, run requests, reports, diagnostics and result tables."""
