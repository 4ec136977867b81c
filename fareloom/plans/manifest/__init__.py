"""Download manifest: fetch history, change detection and download form options."""
