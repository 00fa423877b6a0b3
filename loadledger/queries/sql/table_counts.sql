SELECT * FROM {{rebuild_tables}} WHERE table_name <> 'rejected_readings'
