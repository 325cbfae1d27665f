"""Jobs binding tables on disk to operators: read-only reports and layer writes."""
