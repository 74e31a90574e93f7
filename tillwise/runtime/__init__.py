"""What the jobs need from a cluster: a session, shared files, staged and size-checked tables."""
