SELECT region, problem, stage, count(*) AS n_files, sum(len(lines[2:]))::BIGINT AS n_rows,
       list_sort(list_filter(list_distinct(flatten(list(string_split(lines[1], ',')))), lambda name: name != 'date'))
           AS column_names,
       count(DISTINCT lines[1]) AS n_headers
FROM upload_lines GROUP BY region, problem, stage
QUALIFY stage = if(bool_or(stage = 'processed') OVER (PARTITION BY region, problem), 'processed', 'raw')
