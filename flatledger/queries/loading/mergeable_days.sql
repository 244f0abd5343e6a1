SELECT source, ds, n_rows FROM ${load_status} WHERE state = 'pending'
