"""End-to-end pipelines built from the library's steps. Each is safe to interrupt at any point and rerun."""
