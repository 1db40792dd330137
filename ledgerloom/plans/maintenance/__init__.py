"""Store maintenance: restatements, renames, archiving and compaction."""
