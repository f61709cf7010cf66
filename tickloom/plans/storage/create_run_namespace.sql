SELECT * FROM tick_snapshots
