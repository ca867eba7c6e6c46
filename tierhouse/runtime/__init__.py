"""What jobs need from the cluster: a session, shared folders, lineage cuts and size estimates."""
