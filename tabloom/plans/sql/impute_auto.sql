SELECT row_id, problem, coalesce(nullif(holiday, ''), mode, '') AS holiday,
       coalesce(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$'),
                avg(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$')) OVER dataset)
FROM readings LEFT JOIN (FROM text_modes WHERE column_name = 'holiday') USING (problem)
WINDOW dataset AS (PARTITION BY problem)
