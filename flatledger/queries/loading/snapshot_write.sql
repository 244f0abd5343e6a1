SELECT source || strftime(ds, '_%Y_%m_%d.csv') AS file_name, * FROM ${dedup_exact}
