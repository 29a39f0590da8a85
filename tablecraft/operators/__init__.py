"""Table operators: seeds, models, incremental loads, snapshots, data tests and audits."""
