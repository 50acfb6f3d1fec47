"""Table readers, partitioned snapshot tables and remote-export decoding."""
