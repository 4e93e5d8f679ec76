"""Table maintenance: merging changes, time travel, data cleaning, and copying between environments."""
