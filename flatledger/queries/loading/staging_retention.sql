SELECT source, ds, n_rows AS rows_before,
       if(merged AND ds <= high_water_mark - 3, 0, n_rows) AS rows_after
FROM ${load_status}
WHERE n_rows > 0
