FROM ${snapshot_names} ANTI JOIN (FROM ${logged_days} WHERE staged) USING (source, ds)
