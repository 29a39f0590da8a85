"""Projects: named seeds, models, snapshots and tests that are built in dependency order."""
