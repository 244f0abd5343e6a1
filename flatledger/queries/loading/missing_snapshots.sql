SELECT source, ds, n_pages FROM ${snapshot_catalog} WHERE state = 'to_extract'
