"""The session, the file system and the shared scratch space that everything else runs on."""
