SELECT * FROM sync_target
