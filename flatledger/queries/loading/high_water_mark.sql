SELECT source, high_water_mark, count(*) FILTER (state = 'pending') AS n_pending_days,
       sum(if(state = 'pending', n_rows, 0))::BIGINT AS n_pending_rows
FROM ${load_status}
GROUP BY ALL
