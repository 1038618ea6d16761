SELECT row_id, problem,
       coalesce(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$'),
                avg(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$')) OVER dataset)
FROM readings WINDOW dataset AS (PARTITION BY problem)
