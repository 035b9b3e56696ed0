"""What jobs need from their surroundings: a session, files, scratch space and threads."""
